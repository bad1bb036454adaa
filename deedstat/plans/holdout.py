"""Train/validation splits of the sales, and checks that they are balanced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedstat.operators.lookups import flag_members
from deedstat.operators.reshaping import union_by_name
from deedstat.operators.splitting import (
    approximate_split,
    compute_strata,
    stratified_split,
)
from deedstat.plans.cleaning import PRICE, clean_sales
from deedstat.sources.register import read_table
from deedstat.sources.store import write_tables_by_part
from deedstat.staging import new_scratch_path

VALIDATION_FRACTION = 0.1
SEED = 1
SPLIT_NAMES = ("training", "validation")


def split(sales: DataFrame) -> DataFrame:
    """Add ``stratum`` and an ``is_validation`` flag that is true for 10% of each price quartile."""
    return stratified_split(sales, PRICE, "row_id", VALIDATION_FRACTION, SEED)


def split_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the sales into training and validation sets."""
    flagged = split(sales)
    training = flagged.filter("NOT is_validation")
    validation = flagged.filter("is_validation")
    return training.drop("is_validation"), validation.drop("is_validation")


def write_splits(
    sales: DataFrame, output_dir: str, **metadata: str
) -> tuple[DataFrame, DataFrame]:
    """Write ``training`` and ``validation`` in one pass and return the stored tables."""
    part_expr = "IF(is_validation, 'validation', 'training') AS part"
    labeled = split(sales).selectExpr("* EXCEPT (is_validation)", part_expr)
    tables = write_tables_by_part(
        labeled,
        output_dir,
        dict.fromkeys(SPLIT_NAMES, labeled.columns[:-1]),
        **metadata,
    )
    return tables["training"], tables["validation"]


def training_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the extract's clean sales."""
    training, _ = split_sales(clean_sales(spark, data_dir))
    return training.drop("stratum")


def split_train_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training and validation sets and return each sale's split assignment."""
    output_dir = output_dir or new_scratch_path(spark, "split")
    training, validation = write_splits(clean_sales(spark, data_dir), output_dir)
    return union_by_name(
        split_df.selectExpr(
            "row_id", PRICE, "stratum", f"{is_validation} AS is_validation"
        )
        for split_df, is_validation in ((training, False), (validation, True))
    )


def price_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, row count and validation quota of each price quartile in the split."""
    return compute_strata(clean_sales(spark, data_dir), PRICE, VALIDATION_FRACTION)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training and validation row counts and mean prices by stratum and borough."""
    return (
        split(clean_sales(spark, data_dir))
        .groupBy("stratum", "borough")
        .agg(
            F.expr("count_if(NOT is_validation) AS n_train"),
            F.expr("count_if(is_validation) AS n_validation"),
            F.expr("count_if(is_validation) / count(1) AS validation_share"),
            F.expr("avg(sale_price) FILTER (WHERE NOT is_validation) AS train_mean"),
            F.expr("avg(sale_price) FILTER (WHERE is_validation) AS validation_mean"),
        )
    )


def split_by_picked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sales for validation using an analyst-provided list of row ids."""
    sales = clean_sales(spark, data_dir).select("row_id", PRICE)
    validation_ids = read_table(spark, data_dir, "picked_rows")
    return flag_members(sales, validation_ids, "row_id", "is_validation")


def approx_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 10% of each price quartile with a cheaper, reproducible split."""
    sales = clean_sales(spark, data_dir).select("row_id", PRICE)
    return approximate_split(sales, PRICE, "row_id", VALIDATION_FRACTION, SEED)
