"""Secret scanning based on owner frequency, using only built-in Spark expressions.

Regexes extract candidates, which are then classified by their frequency in the corpus. A value that
appears under many owners is an example copied from documentation. A random-looking value limited to
one or two owners, in any number of their repositories, is probably a live credential. Only hashes
of the values are shuffled or stored.

In all functions, null text is treated as empty and long text is scanned in full. Rows with a null
or duplicate id are each evaluated on their own text, and duplicate rows do not increase the owner
count. All rows with an unknown owner count as a single owner. Other columns are ignored, and empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.tables import store, text_key, text_or_empty
from starweave.plans.skew import lookup


@dataclass(frozen=True)
class SecretDetector:
    """A Java regex whose capture ``group`` is the candidate value and must end the match.

    Candidates from a ``base`` detector are always reported; others only if classified as live.
    ``cue`` is a substring prefilter: texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    cue: str = ""
    base: bool = False


DETECTORS = (
    SecretDetector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        base=True,
    ),
    SecretDetector("access", r"AKIA[A-Z0-9]{12,}", cue="AKIA", base=True),
    SecretDetector("hex", r"[0-9a-f]{32,}", base=True),
    SecretDetector(
        "vendor", r"\b(?:gh[opsru]|github_pat|[rs]k_live|hf|npm)_\w{20,}", cue="_"
    ),
    SecretDetector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", cue=".eyJ"
    ),
    SecretDetector(
        "url", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6, cue="://"
    ),
    SecretDetector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        group=1,
        min_length=40,
        cue="PRIVATE KEY-----",
    ),
    SecretDetector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{32})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
    ),
)

# Keywords that commonly indicate a placeholder value.
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|redacted|your[_-]|password|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "source",
    owner_col: str | None = None,
    min_example_owners: int = 3,
    detectors: Sequence[SecretDetector] = DETECTORS,
) -> DataFrame:
    """Return one row per reported span, with its owner and repository counts and a ``verdict``.

    The verdict is ``example`` if the value appears under at least ``min_example_owners`` owners,
    ``placeholder`` if it does not look random, and ``live`` otherwise. If ``owner_col`` is not set,
    the owner is the repository name up to the first slash. ``key`` identifies the text (see
    ``text_key``). ``start`` and ``end`` are zero-based, end-exclusive code point offsets of the
    value only; the full match, including any preceding name, begins at ``match_start``.
    """
    repository = text_or_empty(repository_col)
    owner = (
        text_or_empty(owner_col) if owner_col else F.substring_index(repository, "/", 1)
    )
    files_df = docs.select(
        text_key(id_col, text_col).alias("key"),
        text_or_empty(text_col).alias("text"),
        repository.alias("repository"),
        owner.alias("owner"),
    )
    candidates_df = store(_extract_candidates(files_df, detectors))
    value_counts_df = (
        candidates_df.groupBy("value_sha256", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("value_sha256")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    verdict = (
        F.when(F.col("n_owners") >= min_example_owners, "example")
        .when(F.col("looks_random"), "live")
        .otherwise("placeholder")
    )
    is_base = F.col("kind").isin(
        [detector.kind for detector in detectors if detector.base]
    )
    return (
        lookup(
            candidates_df.drop("repository", "owner").distinct(),
            value_counts_df,
            "value_sha256",
        )
        .withColumns(
            {"doc_id": F.col("key.doc_id"), "base": is_base, "verdict": verdict}
        )
        .filter(F.col("base") | (F.col("verdict") == "live"))
        .drop("looks_random")
    )


def _extract_candidates(
    files_df: DataFrame, detectors: Sequence[SecretDetector]
) -> DataFrame:
    """Extract candidate secrets and their offsets.

    Spark's regex functions do not return an offset for each match, so offsets are computed as a
    running sum of the distances between matches.
    """
    matches = F.flatten(
        F.array(*(_matches(F.col("text"), detector) for detector in detectors))
    )
    file_cols = ["key", "repository", "owner"]
    exploded_df = files_df.select(
        *file_cols, F.posexplode(matches).alias("ordinal", "match")
    )
    window_spec = Window.partitionBy(*file_cols, "kind").orderBy("ordinal")
    return (
        exploded_df.select(*file_cols, "ordinal", "match.*")
        .distinct()
        .withColumn("end", F.sum("advance").over(window_spec))
        .filter("long_enough")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .select(
            *file_cols,
            "kind",
            "start",
            "end",
            "match_start",
            "value_sha256",
            "looks_random",
        )
    )


def _matches(text: Column, detector: SecretDetector) -> Column:
    """Return the leftmost non-overlapping matches, each with its distance from the previous one."""
    pattern = F.lit(detector.pattern)
    raw_matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match_struct(match: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(value).alias("length"),
            F.length(match["whole"]).alias("match_length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_sha256"),
            _looks_random(value).alias("looks_random"),
        )

    match_structs = F.transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    has_match = text.contains(detector.cue) & text.rlike(detector.pattern)
    return F.when(has_match, match_structs).otherwise(F.array())


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    is_identifier = value.rlike(r"^(?:[a-z_.-]+|[A-Z_]+)$")
    return (
        has_enough_distinct_chars & ~is_identifier & ~value.rlike(PLACEHOLDER_PATTERN)
    )


def attach_secret_spans(
    docs: DataFrame, secrets: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, along with its secret ``spans``.

    Spans are sorted by start, then end, then kind.
    """
    span = F.struct("start", "end", "kind", "base", "verdict", "match_start")
    spans_df = secrets.groupBy("key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), text_key(id_col, text_col).alias("key")
    )
    return lookup(keyed_df, spans_df, "key", "left").select(
        "row", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    secrets: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    marker: str = "<SECRET>",
) -> DataFrame:
    """Replace the spans of ``secrets`` in ``docs`` with ``marker``, merging overlapping spans.

    Rows with no spans, including those with null text, are returned unchanged.
    """
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    gap = F.struct(
        F.coalesce("reached", F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    gaps_df = (
        secrets.withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, gap))).alias("gaps"),
            F.max("end").alias("last_end"),
        )
    )
    text = F.col("row")[text_col]
    trailing_gap = F.struct(
        F.col("last_end").alias("start"), F.length(text).cast("long").alias("end")
    )

    def join_gaps(characters: Column) -> Column:
        def slice_text(segment: Column) -> Column:
            length = segment["end"] - segment["start"]
            return F.array_join(F.slice(characters, segment["start"] + 1, length), "")

        return F.array_join(
            F.transform(F.array_append("gaps", trailing_gap), slice_text), marker
        )

    # Split the text once; substring would rescan code points from the start for every gap.
    redacted = F.transform(F.array(F.split(text, "")), join_gaps)[0]
    output_text = F.when(F.col("gaps").isNotNull(), redacted).otherwise(text)
    keyed_df = docs.select(
        F.struct("*").alias("row"), text_key(id_col, text_col).alias("key")
    )
    joined_df = lookup(keyed_df, gaps_df, "key", "left")
    return joined_df.select(
        F.col("row").withField(text_col, output_text).alias("row")
    ).select("row.*")
