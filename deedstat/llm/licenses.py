"""Detect each file's license from its own notice or the nearest license file in its directory tree.

Each line, paragraph and full text is matched as a *passage*, so a header is detected at any
position. Each run of *legal* lines is also a passage; a line is legal if at least half of its words
are part of a bigram found in a template. This detects headers in any comment style, even directly
adjacent to code. Passages and license templates are sparse TF-IDF vectors, weighted by
``(1 + ln tf) * (1 + ln((N + 1) / (df + 1)))`` over all N files and compared by cosine similarity.

A map-side prefilter drops passages that cannot reach the threshold. It uses exact weights for
template terms and the minimum possible weight for all other terms, so it has no false negatives.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedstat.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    to_list_array,
    split_text_batches,
)
from deedstat.llm.frames import (
    column,
    text_digest,
    inner_join_lookup,
    share,
    text_or_empty,
)
from deedstat.llm.license_notices import (
    NOTICES,
    PERMISSIVE,
    ALL_RIGHTS_RESERVED,
    RESTRICTIVE_NAMES,
    GENERIC_BSD,
    UNRECOGNIZED,
)
from deedstat.llm.words import ALPHANUMERIC, Words, split_words
from deedstat.operators.lookups import join_lookup
from deedstat.staging import Measured, measure

LICENSE_FILE_PATTERN = r"(?i)(^|[-_. ])((un)?licen[cs]es?|copying)(v?\d+)?([-_. ]|$)"
# Code, data and image extensions. These files are never license files, regardless of name.
NON_LICENSE_FILE_PATTERN = (
    r"(?i)\.(bat|c|cc|cfg|class|cmake|cpp|cs|css|csv|dart|ex|gif|go|gradle|h|hpp|hs|ini|jar|java|"
    r"jpg|js|json|jsx|kt|lua|m|mjs|mk|php|pl|pm|png|proto|ps1|py|pyc|pyi|r|rb|rs|scala|sh|sql|svg|"
    r"swift|toml|ts|tsx|vue|xml|yaml|yml)$"
)
# To classify a license file, a passage must reach this fraction of the file's legal word count, or
# match a restrictive notice with at least this cosine similarity.
DECISIVE_SHARE = 0.1
VERBATIM_THRESHOLD = 0.95
# Long legal texts are all similar, so the allowed distance is halved for templates this long.
LONG_TEMPLATE_WORDS = 500
SLICES_PER_COUNT = 8

# Minimum line breaks between passages, for lines, paragraphs and full texts respectively.
_LINE_BREAK_THRESHOLDS = (1, 2, math.inf)
_PASSAGE_COLUMNS = ["digest", "first_line", "last_line", "decisive"]
_LICENSE_PRIORITY_SQL = f"""CASE license WHEN '{UNRECOGNIZED}' THEN 4 WHEN '{ALL_RIGHTS_RESERVED}' THEN 3
    WHEN '{GENERIC_BSD}' THEN 2 ELSE INT(license IN {PERMISSIVE}) END AS standing"""
_SPDX_TAG_PATTERN = r"SPDX-License-Identifier:[ \t]*+([\w.+() -]*[\w+)])"
# Optional suffixes of an SPDX identifier: a version range and a license exception.
_SPDX_QUALIFIER_PATTERN = r"(-only|-or-later|\+)?( with [\w.-]+)?$"
# Phrases that place a file under restrictive terms. Comment markers may appear between words.
_FILLER_PATTERN = r"the|terms|and|conditions|of|either|version|v?\d+|or|later|GNU|Affero|Lesser|Library"
_RESTRICTION_PATTERN = (
    rf"(?i)\b((under|subject to|governed by)( ({_FILLER_PATTERN})){{0,16}} ({'|'.join(RESTRICTIVE_NAMES)})"
    r"(v?\d+)?|proprietary and confidential|confidential and proprietary)\b"
).replace(" ", r"\W++")


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect the license of each file. Paths are "/"-separated and start with the repository.

    Returns one row per input row: the ID, ``path``, ``license``, cosine ``similarity``, the
    ``license_path`` and 1-based ``line`` of the match, ``origin``, and ``declared`` (the value of
    the file's own SPDX tag). ``origin`` is one of:

    - ``header``: the file has an SPDX tag or a passage that reaches ``threshold``, regardless of
      position or file length. A tag that does not name a single known license gives
      ``NOASSERTION``. The tag overrides a text match, unless the tag is permissive and the match
      is not. A file that matches no template but states that it is restrictively licensed or
      confidential is also ``NOASSERTION``, unless it can inherit a non-permissive license;
    - ``license_file``: the file has a name like LICENSE, COPYING-GPL or MIT-LICENSE.txt. If its
      text is unrecognized, its license is ``NOASSERTION``, which shadows ancestor licenses. A
      matching line in mostly unrecognized legal text counts only as a verbatim restrictive notice;
    - ``inherited``: taken from the nearest enclosing directory that has a license file;
    - ``none``: no license was found, and the license columns are null.

    Each passage is assigned to its most similar template. Multiple passages, or multiple license
    files in one directory, are ranked: non-permissive licenses first, then specific permissive
    ones, generic ones and "all rights reserved". Ties are broken by highest similarity, then by
    license name, path and line. Null or empty text matches nothing, and files without a path are
    excluded from inheritance. Null and duplicate IDs are passed through, and duplicate rows are
    counted separately. Other columns are ignored, and empty input produces an empty result.
    """
    path_parts = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    file_cols = column(id_col).alias("id"), column(path_col).alias("path")
    text = text_or_empty(text_col)
    restriction_line = _first_match_line(text, _RESTRICTION_PATTERN).alias(
        "restriction"
    )
    metadata = measure(
        files.select(
            *file_cols, text_digest(text_col), _extract_spdx_tag(text), restriction_line
        )
    )
    texts = files.select(text_digest(text_col), text)
    notices = _match_notices(texts, metadata.rows, templates, threshold)
    filename = F.try_element_at(path_parts, F.lit(-1))
    matched_df = join_lookup(metadata.frame, notices, ["digest"]).withColumns(
        {
            "directory": F.slice(
                path_parts, 1, F.greatest(F.array_size(path_parts) - 1, F.lit(0))
            ),
            "governs": (
                filename.rlike(LICENSE_FILE_PATTERN)
                & ~filename.rlike(NON_LICENSE_FILE_PATTERN)
            ).eqNullSafe(True),
        }
    )
    file_licenses = _with_file_license(matched_df, templates)
    resolved_df = _apply_restrictions(
        join_lookup(
            file_licenses, _resolve_inherited_licenses(file_licenses), ["directory"]
        )
    )
    origin_sql = """CASE WHEN governs THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin"""
    return resolved_df.withColumn("found", F.coalesce("own", "inherited")).select(
        F.col("id").alias(id_col),
        "path",
        "found.license",
        F.expr("round(1 - found.distance, 9) AS similarity"),
        F.expr("found.path AS license_path"),
        "found.line",
        F.expr(origin_sql),
        "tag.declared",
    )


def _extract_spdx_tag(text: Column) -> Column:
    """Extract the first SPDX tag as a struct of its ``declared`` license and ``line`` number."""
    line = _first_match_line(text, _SPDX_TAG_PATTERN)
    tag = F.struct(
        F.regexp_extract(text, _SPDX_TAG_PATTERN, 1).alias("declared"),
        line.alias("line"),
    )
    return F.when(text.contains("SPDX-") & line.isNotNull(), tag).alias("tag")


def _first_match_line(text: Column, pattern: str) -> Column:
    """Return the 1-based line number where the first match starts, or null if there is none."""
    start = F.regexp_instr(text, F.lit(pattern))
    return F.when(
        start > 0, 1 + F.regexp_count(F.left(text, start), F.lit("\n")).cast("long")
    )


def _with_file_license(
    files: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``own``, the license detected in the file, as a struct that sorts the best match first."""
    spdx_id_map = F.create_map(
        *(F.lit(text) for name in templates for text in (name.lower(), name))
    )
    spdx_id = spdx_id_map[
        F.regexp_replace(F.lower("tag.declared"), _SPDX_QUALIFIER_PATTERN, "")
    ]
    tag_license = F.when(F.isnotnull("tag"), F.coalesce(spdx_id, F.lit(UNRECOGNIZED)))
    line_sql = "coalesce(notice.line, tag.line) AS line"
    match_fields = (
        f"{_LICENSE_PRIORITY_SQL}, notice.distance, license, path, {line_sql}"
    )
    tag_overrides = f"tagged <> notice.license AND NOT (notice.standing = 0 AND tagged IN {PERMISSIVE})"
    fallback_license = F.when(F.col("governs"), UNRECOGNIZED)
    return (
        files.withColumns(
            {"tagged": tag_license, "notice": F.expr("IF(governs, ruling, notice)")}
        )
        .withColumn("notice", F.expr(f"IF({tag_overrides}, NULL, notice)"))
        .withColumn("license", F.coalesce("notice.license", "tagged", fallback_license))
        .withColumn("own", F.expr(f"IF(license IS NULL, NULL, struct({match_fields}))"))
    )


def _apply_restrictions(files: DataFrame) -> DataFrame:
    """Mark unmatched restricted files NOASSERTION unless they inherit a non-permissive license."""
    no_inherited_restriction = f"inherited IS NULL OR inherited.license IN {PERMISSIVE}"
    unrecognized_sql = f"""struct(NULL AS standing, NULL AS distance, '{UNRECOGNIZED}' AS license, path,
        restriction AS line)"""
    file_license_sql = f"IF(own IS NULL AND restriction IS NOT NULL AND ({no_inherited_restriction}), {unrecognized_sql}, own)"
    return files.withColumn("own", F.expr(file_license_sql))


def _resolve_inherited_licenses(files: DataFrame) -> Measured:
    """Resolve each directory's license from the nearest license file in it or an ancestor."""
    license_files_by_dir = files.filter("governs").groupBy(
        F.col("directory").alias("ancestor")
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = files.select("directory").filter("directory IS NOT NULL").distinct()
    ancestor_licenses = inner_join_lookup(
        directories.withColumn("ancestor", F.explode(F.expr(ancestors_sql))),
        measure(license_files_by_dir.agg(F.min("own").alias("finding"))),
        ["ancestor"],
    )
    nearest_license = F.max_by("finding", F.size("ancestor")).alias("inherited")
    return measure(ancestor_licenses.groupBy("directory").agg(nearest_license))


def _match_notices(
    texts: DataFrame,
    num_files: int,
    templates: Mapping[str, Sequence[str]],
    threshold: float,
) -> Measured:
    """Find each distinct text's best match overall (``notice``) and as a license file (``ruling``)."""
    spark = texts.sparkSession
    idf = (1 + F.log((num_files + 1) / (F.sum("files") + 1))).alias("idf")
    idf_df = measure(
        _partial_document_frequencies(texts).groupBy("term").agg(idf)
    ).frame
    vectors = _Templates.of(templates, idf_df, num_files)
    broadcast_vectors = share(spark, vectors)

    def prefilter_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            yield from broadcast_vectors.value.candidates(
                batch["digest"], words, threshold
            )

    schema = """digest BINARY, first_line LONG, last_line LONG, decisive BOOLEAN,
        term ARRAY<LONG>, tf ARRAY<LONG>"""
    passages = measure(
        texts.mapInArrow(prefilter_passages, schema).dropDuplicates(_PASSAGE_COLUMNS)
    ).frame
    terms = passages.select(*_PASSAGE_COLUMNS, F.inline(F.arrays_zip("term", "tf")))
    idf_lookup = measure(
        inner_join_lookup(idf_df, measure(terms.select("term").distinct()), ["term"])
    )
    weight = (1 + F.log("tf")) * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*_PASSAGE_COLUMNS)))
    tfidf_df = join_lookup(terms, idf_lookup, ["term"]).withColumn(
        "weight", weight / norm
    )
    shared_terms = inner_join_lookup(
        tfidf_df, measure(spark.createDataFrame(vectors.rows)), ["term"]
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias(
        "cosine"
    )
    similarities = shared_terms.groupBy(
        *_PASSAGE_COLUMNS, "template", "license", "leeway"
    ).agg(cosine)
    matches = similarities.filter(
        F.col("cosine") >= F.round(1 - (1 - threshold) * F.col("leeway"), 9)
    )
    nearest = F.expr("min(struct(1 - cosine AS distance, license)) AS nearest")
    passage_matches = (
        matches.groupBy(*_PASSAGE_COLUMNS)
        .agg(nearest)
        .select(*_PASSAGE_COLUMNS, "nearest.*")
    )
    best_match_sql = (
        f"min(struct({_LICENSE_PRIORITY_SQL}, distance, license, first_line AS line))"
    )
    is_verbatim_restriction = f"license NOT IN {(*PERMISSIVE, ALL_RIGHTS_RESERVED)} AND 1 - distance >= {VERBATIM_THRESHOLD}"
    license_file_match_sql = f"{best_match_sql} FILTER (WHERE decisive OR {is_verbatim_restriction}) AS ruling"
    return measure(
        passage_matches.groupBy("digest").agg(
            F.expr(f"{best_match_sql} AS notice"), F.expr(license_file_match_sql)
        )
    )


def _partial_document_frequencies(texts: DataFrame) -> DataFrame:
    """Compute map-side partial counts of the files containing each term."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(split_text_batches(batches), SLICES_PER_COUNT):
            tokenized = (split_words(batch["text"], ALPHANUMERIC) for batch in group)
            doc_terms = [
                words.vocabulary_hashes[words.tally(words.owners)[1]]
                for words in tokenized
            ]
            terms, doc_counts = np.unique(np.concatenate(doc_terms), return_counts=True)
            yield pa.record_batch({"term": terms.view(np.int64), "files": doc_counts})

    return texts.select("text").mapInArrow(count_documents, "term LONG, files LONG")


@dataclass(frozen=True)
class _Templates:
    """L2-normalized template vectors, stored as ``rows`` for joins and a matrix over sorted terms.

    ``neighbours`` holds the integer-encoded bigrams that occur in any template.
    """

    rows: pa.Table
    terms: np.ndarray
    idf: np.ndarray
    matrix: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def of(
        cls, templates: Mapping[str, Sequence[str]], idf_df: DataFrame, num_files: int
    ) -> "_Templates":
        names = pa.array(
            [name for name, texts in templates.items() for _ in texts], pa.string()
        )
        texts = pa.array(
            [text for texts in templates.values() for text in texts], pa.string()
        )
        words = split_words(texts, ALPHANUMERIC)
        template_ids, codes, tf = words.tally(words.owners)
        hashes = words.vocabulary_hashes.view(np.int64)
        terms, term_idx = np.unique(hashes[codes], return_inverse=True)

        template_terms = measure(
            idf_df.sparkSession.createDataFrame(pa.table({"term": terms}))
        )
        corpus_idf = inner_join_lookup(idf_df, template_terms, ["term"]).toArrow()
        idf = np.full(len(terms), 1 + math.log(num_files + 1))
        idf[np.searchsorted(terms, corpus_idf["term"].to_numpy())] = corpus_idf[
            "idf"
        ].to_numpy()

        weights = (1 + np.log(tf)) * idf[term_idx]
        weights /= np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        matrix = np.zeros((len(texts), len(terms)), np.float32)
        matrix[template_ids, term_idx] = weights
        columns = {
            "template": template_ids,
            "term": terms[term_idx],
            "template_weight": weights,
        }
        distance_scale = np.where(words.sizes < LONG_TEMPLATE_WORDS, 1, 0.5)
        table = pa.table(
            {
                **columns,
                "license": names.take(template_ids),
                "leeway": distance_scale[template_ids],
            }
        )
        term_sequence = np.searchsorted(terms, hashes)[words.codes]
        bigrams = term_sequence[:-1] * len(terms) + term_sequence[1:]
        return cls(
            table, terms, idf, matrix, np.unique(bigrams[words.positions[1:] > 0])
        )

    def candidates(
        self, digests: pa.Array, words: Words, threshold: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield passages whose cosine similarity to any template could reach the threshold."""
        hashes = words.vocabulary_hashes.view(np.int64)
        lines = words.lines
        term_idx = find_sorted(self.terms, hashes)
        min_idf = np.append(self.idf, 1.0)[term_idx]
        is_legal = self._in_legal_lines(words, term_idx[words.codes])
        legal_word_counts = np.bincount(words.owners[is_legal], minlength=len(digests))
        for word_idx, is_start in _iter_passages(words, is_legal):
            boundaries = np.append(np.flatnonzero(is_start), len(is_start))
            keys = (np.cumsum(is_start) - 1) << 32 | words.codes[word_idx]
            keys, tf = np.unique(keys, return_counts=True)
            passage_ids, codes = keys >> 32, keys & 0xFFFFFFFF
            weights = (1 + np.log(tf)) * min_idf[codes]
            dot_threshold = (threshold - 1e-6) * np.sqrt(
                np.bincount(passage_ids, weights**2)
            )
            # The dot product with a unit vector is bounded by the passage's norm over template terms.
            is_known = term_idx[codes] >= 0
            may_match = (
                np.sqrt(np.bincount(passage_ids, weights**2 * is_known)) > dot_threshold
            )
            known_idx = np.flatnonzero(is_known & may_match[passage_ids])
            row_idx = passage_ids[known_idx]
            col_idx = term_idx[codes[known_idx]]
            values = weights[known_idx]
            max_dot = np.zeros(len(boundaries) - 1)
            for template in self.matrix:
                max_dot = np.maximum(
                    max_dot,
                    np.bincount(row_idx, values * template[col_idx], len(max_dot)),
                )
            is_candidate = max_dot > dot_threshold
            offsets = sizes_to_offsets(np.bincount(passage_ids)[is_candidate])
            first_word_idx = word_idx[boundaries[:-1][is_candidate]]
            doc_idx = words.owners[first_word_idx]
            yield pa.record_batch(
                {
                    "digest": digests.take(doc_idx),
                    "first_line": lines[first_word_idx],
                    "last_line": lines[word_idx[boundaries[1:][is_candidate] - 1]],
                    "decisive": np.diff(boundaries)[is_candidate]
                    >= DECISIVE_SHARE * legal_word_counts[doc_idx],
                    "term": to_list_array(
                        hashes[codes[is_candidate[passage_ids]]], offsets
                    ),
                    "tf": to_list_array(tf[is_candidate[passage_ids]], offsets),
                }
            )

    def _in_legal_lines(self, words: Words, term_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the words in legal lines, given each word's term index (-1 if absent)."""
        starts = np.flatnonzero(
            (term_idx[:-1] >= 0) & (term_idx[1:] >= 0) & (words.positions[1:] > 0)
        )
        bigrams = term_idx[starts] * len(self.terms) + term_idx[starts + 1]
        starts = starts[find_sorted(self.neighbours, bigrams) >= 0]
        in_template_bigram = np.zeros(len(term_idx), bool)
        in_template_bigram[starts] = in_template_bigram[starts + 1] = True
        line_ids = np.cumsum(_starts_passage(words, 1)) - 1
        return (2 * np.bincount(line_ids, in_template_bigram) >= np.bincount(line_ids))[
            line_ids
        ]


def _iter_passages(
    words: Words, is_legal: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and a passage-start mask for each passage type."""
    for min_line_breaks in _LINE_BREAK_THRESHOLDS:
        yield np.arange(len(is_legal)), _starts_passage(words, min_line_breaks)
    legal_idx = np.flatnonzero(is_legal)
    yield legal_idx, (np.diff(legal_idx, prepend=-2) > 1) | (
        words.positions[legal_idx] == 0
    )


def _starts_passage(words: Words, min_line_breaks: float) -> np.ndarray:
    """Return a mask of the words that start a text or follow at least ``min_line_breaks`` breaks."""
    return (words.positions == 0) | (np.diff(words.lines, prepend=0) >= min_line_breaks)
