"""Detect benchmark contamination in documents, including items with altered numbers, names or units.

Texts are tokenized, lowercased and stripped of punctuation. A text's template replaces each number, name
and unit with a typed placeholder. Sliding windows (n-grams) of both the tokens and the template are hashed
and joined with those of the benchmark. Exact matches always count. Template matches count only if their
substitutions are consistent: within one alignment of the two texts, each item value always maps to the same
document value, and distinct names stay distinct. All steps use native Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    unpack_row,
    join_on_document_key,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.barriers import with_column_once
from loglantern.plans.scratch import materialize, scratch_folder, write_with_metrics
from loglantern.plans.sizing import ensure_parallelism

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of measure and currency.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
_UNIT_NOUNS = """second minute hour day week month year millimeter millimetre centimeter centimetre meter metre
    kilometer kilometre yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
    pint quart gallon degree volt watt joule cent dollar euro rupee""".split()
_UNIT_SIGNS = "foot feet inch inches percent mm cm km ft mph mg kg oz lb lbs ml % ° $ € £ ¥".split()
_UNITS = _UNIT_NOUNS + [f"{noun}s" for noun in _UNIT_NOUNS] + _UNIT_SIGNS

# Japanese and Chinese are written without spaces, so each of their characters is a token.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{{Sc}}\p{{N}}{_CJK_RANGES}]"
_CAPITALISED = r"^\p{Lu}\p{Ll}"

# Maximum size, in 64-bit words, of the Bloom filter that prunes windows before their tokens are copied or shuffled.
_MAX_BITMAP_SIZE = 1 << 20

_ITEM_COLUMNS = ["item_key", "item_id", "item_tokens"]


def _placeholder(token: Column, value: Column) -> Column:
    return (
        F.when(value.isin(_UNITS), UNIT)
        .when((value < ":") | value.isin(_NUMBER_WORDS), NUMBER)
        .when((token != value) & token.rlike(_CAPITALISED), NAME)
        .otherwise(value)
    )


def with_templates(df: DataFrame) -> DataFrame:
    """Replace `text` with `values` (its lowercase tokens) and `template`. Any capitalized word is treated as a name."""
    df = with_column_once(df, "tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
    df = with_column_once(
        df, "values", F.split(F.lower(F.array_join("tokens", " ")), " ")
    )
    return with_column_once(
        df, "template", F.zip_with("tokens", "values", _placeholder)
    ).drop("text", "tokens")


def _is_placeholder(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _window_hash(tokens_col: str, width: int) -> Column:
    return F.xxhash64(
        *[F.get(tokens_col, F.col("start") + offset) for offset in range(width)]
    )


def _item_windows(benchmark: DataFrame, window: int, min_tokens: int) -> DataFrame:
    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item_key", F.xxhash64("item_id", "text"))
    )
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also build a template with names unmasked.
    with_names = F.zip_with(
        "template",
        "values",
        lambda token, value: F.when(token == NAME, value).otherwise(token),
    )

    def slice_window(tokens_col: str) -> Column:
        return F.slice(tokens_col, F.col("item_start") + 1, "width")

    return (
        with_templates(items)
        .filter(F.size("values") >= min_tokens)
        .withColumns(
            {
                "item_tokens": F.size("values"),
                "width": F.least(F.size("values"), F.lit(window)),
            }
        )
        .withColumn("view", F.explode(F.array("values", "template", with_names)))
        .withColumn(
            "item_start",
            F.explode(F.sequence(F.lit(0), F.col("item_tokens") - F.col("width"))),
        )
        .withColumns(
            {
                "view": slice_window("view"),
                "kinds": slice_window("template"),
                "item_values": slice_window("values"),
                "start": F.lit(0),
            }
        )
        .filter(2 * F.size(F.filter("view", _is_placeholder)) <= F.col("width") + 2)
        .select(
            *_ITEM_COLUMNS,
            "item_start",
            "width",
            "kinds",
            "item_values",
            _window_hash("view", window).alias("window"),
        )
        .distinct()
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    hashes = [
        _window_hash(tokens_col, width)
        for width in widths
        for tokens_col in ("values", "template")
    ]
    return (
        with_templates(ensure_parallelism(docs.select(*document_key(), "text")))
        .filter(F.size("values") >= min(widths))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.size("values") - min(widths)))
        )
        .withColumn("window", F.explode(F.array(*hashes)))
    )


def _prefilter_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Prune document windows with a bounded-size Bloom filter of the benchmark window hashes."""
    bucket = F.pmod(F.shiftright("window", 12), F.lit(_MAX_BITMAP_SIZE)).alias("cell")
    bitmask = F.expr(
        "shiftleft(1L, int(window & 63)) | shiftleft(1L, int(shiftright(window, 6) & 63))"
    )
    bloom_filter = F.broadcast(
        item_windows.groupBy(bucket).agg(F.bit_or(bitmask).alias("bits"))
    )
    return (
        doc_windows.select("*", bucket)
        .join(bloom_filter, "cell")
        .filter(F.col("bits").bitwiseAND(bitmask) == bitmask)
    )


def _covered_positions(starts: Column) -> Column:
    return F.array_distinct(
        F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + F.col("width") - 1)
            )
        )
    )


def _has_consistent_substitutions(substitutions: Column) -> Column:
    def is_unique_by(pairs: Column, field: str) -> Column:
        return F.size(F.array_distinct(pairs[field])) == F.size(pairs)

    name_substitutions = F.filter(substitutions, lambda pair: pair["kinds"] == NAME)
    return is_unique_by(substitutions, "item_values") & is_unique_by(
        name_substitutions, "found"
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    enough_tokens: int = 13,
    shortest_item: int = 6,
) -> DataFrame:
    """Return one row per document key and matching item of the `(item_id, text)` benchmark.

    Matching windows must cover at least `enough_tokens` tokens or 80% of the item. `coverage` is the fraction
    covered, and `reparameterised` is true if that coverage relies on substitutions. Items shorter than a window
    must match in full, and those with fewer than `shortest_item` tokens are skipped as too common.
    """
    with scratch_folder(docs.sparkSession, "benchmark") as scratch_dir:
        item_windows = _item_windows(benchmark, window, shortest_item)
        item_windows, metrics = write_with_metrics(
            item_windows, f"{scratch_dir}/windows", widths=F.collect_set("width")
        )
        doc_windows = _prefilter_windows(
            _document_windows(docs, sorted(metrics["widths"] or [window])), item_windows
        )
        window_tokens = F.slice("values", F.col("start") + 1, window).alias("found")
        doc_windows = doc_windows.select(
            *DOCUMENT_KEY, "start", "window", window_tokens
        )

        is_exact_match = F.col("found") == F.col("item_values")
        substitutions = F.filter(
            F.arrays_zip("kinds", "item_values", "found"),
            lambda pair: _is_placeholder(pair["kinds"]),
        )
        alignments = (
            join_lookup(doc_windows, item_windows, ["window"], salt_from="id_key")
            .withColumn("found", F.slice("found", 1, "width"))
            .groupBy(
                *DOCUMENT_KEY,
                *_ITEM_COLUMNS,
                "width",
                (F.col("start") - F.col("item_start")).alias("shift"),
            )
            .agg(
                F.collect_set("item_start").alias("starts"),
                F.collect_set(F.when(is_exact_match, F.col("item_start"))).alias(
                    "written"
                ),
                F.array_distinct(F.flatten(F.collect_set(substitutions))).alias(
                    "fillings"
                ),
            )
        )
        valid_starts = F.when(
            _has_consistent_substitutions(F.col("fillings")), F.col("starts")
        ).otherwise(F.col("written"))
        matches = (
            alignments.groupBy(*DOCUMENT_KEY, *_ITEM_COLUMNS, "width")
            .agg(
                F.flatten(F.collect_set(valid_starts)).alias("starts"),
                F.flatten(F.collect_set("written")).alias("written"),
            )
            .withColumn("tokens", F.size(_covered_positions(F.col("starts"))))
            .filter(
                (F.col("tokens") >= enough_tokens)
                | (5 * F.col("tokens") >= 4 * F.col("item_tokens"))
            )
            .select(
                *DOCUMENT_KEY,
                "item_id",
                (F.col("tokens") / F.col("item_tokens")).alias("coverage"),
                (F.col("tokens") > F.size(_covered_positions(F.col("written")))).alias(
                    "reparameterised"
                ),
            )
        )
        return materialize(matches, "benchmark-matches")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, item_id, coverage, reparameterised)` for every input row.

    The last three describe the highest-coverage match from `benchmark_matches`, with ties broken by lowest
    `item_id`, and are null for a clean document. Null and empty texts never match, on either side. Null and
    duplicate ids are preserved, duplicate items count once, texts are never truncated, and other columns are
    ignored. An empty benchmark flags nothing, and an empty document table produces an empty result.
    """
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "reparameterised", "coverage")
    ).alias("best")
    matches = benchmark_matches(docs, benchmark, **match_options)
    match_summary = matches.groupBy(*DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"), best_match
    )
    doc_keys = docs.select("doc_id", *document_key())
    return join_lookup(
        doc_keys, match_summary, DOCUMENT_KEY, salt_from="doc_id", how="left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *[
            F.col("best")[name].alias(name)
            for name in ("item_id", "coverage", "reparameterised")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: int
) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag, preserving all columns."""
    match_counts = (
        benchmark_matches(docs, benchmark, **match_options)
        .groupBy(*DOCUMENT_KEY)
        .count()
    )
    return unpack_row(join_on_document_key(docs, match_counts).filter("count is null"))
