"""Streaming jobs over deduplicated filings: weekly prices, scoring and daily error metrics.

Filings can be redelivered or arrive months late and must not be dropped, so there is no watermark.
The state is the set of filing ids, which is distributed evenly across state store partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedstat.functions.measures import rmse
from deedstat.operators.effects import EffectsModel
from deedstat.plans.cleaning import PRICE, filter_clean_sales
from deedstat.plans.trends import compute_weekly_means
from deedstat.streaming.running import deduplicate_stream, start_aggregate_sink, start


def start_weekly_prices(
    filings: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_prices``, the count and mean price of newly filed sales per week."""
    sales = _clean_and_deduplicate(filings.filter("kind = 'new'"), "sale_date")
    return start_aggregate_sink(
        compute_weekly_means(sales), output_dir, "weekly_prices", every
    )


def score_filings(filings: DataFrame, model: EffectsModel, *columns: str) -> DataFrame:
    """Return each clean filing with ``pred`` and ``error``, both null for unseen category levels."""
    predictions = model.predict(
        _clean_and_deduplicate(filings, *columns, *model.effects)
    )
    return predictions.selectExpr(
        "filing_id", *columns, PRICE, "pred", "sale_price - pred AS error"
    )


def start_scoring(
    filings: DataFrame, model: EffectsModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append scored filings to ``scored_filings``, a directory readable by ``spark.read.parquet``."""
    writer = score_filings(filings, model, "row_id").writeStream.format("parquet")
    return start(
        writer.option("path", f"{output_dir}/scored_filings"), output_dir, every
    )


def start_error_monitor(
    filings: DataFrame, model: EffectsModel, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_errors``, the model's error metrics per filing day.

    ``rmse`` is null if any filing that day has an unseen category level; ``rmse_known`` excludes
    those filings.
    """
    scored_df = score_filings(filings, model, "filed_at")
    daily_errors = scored_df.groupBy(F.expr("to_date(filed_at) AS filed_day")).agg(
        F.expr("count(1) AS n"),
        F.expr("count_if(pred IS NULL) AS n_missing"),
        rmse(F.col("error")).alias("rmse"),
        F.expr("sqrt(avg(error * error)) AS rmse_known"),
    )
    return start_aggregate_sink(daily_errors, output_dir, "daily_errors", every)


def _clean_and_deduplicate(filings: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        filter_clean_sales(filings).select("filing_id", PRICE, *columns), "filing_id"
    )
