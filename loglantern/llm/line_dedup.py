"""Remove lines shared by many documents, using an LSM-style index of line hashes.

A run is an immutable table of line hashes and their document counts, stored in files sorted by hash. Each
new batch is sort-merge anti-joined against the lines already known to be common, and the remainder is
written as a level-0 run. A full level is compacted into a single run at the next level, so each hash is
rewritten only a logarithmic number of times and earlier batches are never reread.
"""

import re
import string
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglantern.errors import InputError
from loglantern.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    unpack_row,
    join_on_document_key,
)
from loglantern.operators.skew import join_lookup
from loglantern.plans.barriers import with_column_once
from loglantern.plans.scratch import materialize, materialized, scratch_folder
from loglantern.sources import files

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, documents long"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-\w+")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the document key, `line_no` and 128-bit hash of each normalized line of at least `min_length` code points.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z.
    """
    lines = docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY, F.posexplode(_split_lines(F.col("text")))
    )
    normalized = with_column_once(
        lines, "key", _ascii_lower(F.btrim("col", F.lit(_WHITE_SPACE)))
    )
    hash_exprs = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return normalized.filter(F.length("key") >= min_length).select(
        *DOCUMENT_KEY, F.col("pos").alias("line_no"), *hash_exprs
    )


class Run(NamedTuple):
    """A sorted run covering batches `first` through `last`, inclusive."""

    level: int
    first: int
    last: int
    path: str


class LineIndex:
    """An incremental index of line hashes, for a corpus that arrives in disjoint batches of documents.

    All state is stored in `folder`, so a later job can resume with the same `min_documents`.
    Runs superseded by compaction are ignored and left for a retention policy to delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int = 10,
        runs_per_level: int = 3,
    ):
        if runs_per_level < 2:
            raise InputError("A level must hold at least two runs.")
        self.spark, self.folder = spark, folder
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level

    def runs(self) -> list[Run]:
        """Return the committed runs that have not been superseded, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.fullmatch, files.names_in(self.spark, self.folder)
        )
        stored_runs = [
            Run(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
            if match
        ]
        active_runs = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.last)):
            if (not active_runs or run.first > active_runs[-1].last) and files.exists(
                self.spark, f"{run.path}/_SUCCESS"
            ):
                active_runs.append(run)
        return active_runs

    def add(self, hashes: DataFrame) -> None:
        """Add document counts for a batch of `hash_lines` output, then compact any full levels."""
        runs = self.runs()
        counts = (
            hashes.select(*DOCUMENT_KEY, *_HASH_COLUMNS)
            .distinct()
            .groupBy(*_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"))
        )
        if runs:
            common_hashes = self._read(runs).filter(
                F.col("documents") >= self.min_documents
            )
            counts = counts.join(
                common_hashes.hint("merge"), _HASH_COLUMNS, "left_anti"
            )
        batch_id = runs[-1].last + 1 if runs else 0
        level = 0
        self._write(counts, level, batch_id, batch_id)
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.runs_per_level
        ):
            level += 1
            self._write(self._merged(level_runs), level, level_runs[0].first, batch_id)

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines found in at least `min_documents` documents across all indexed batches."""
        return (
            self._merged(self.runs())
            .filter(F.col("documents") >= self.min_documents)
            .select(*_HASH_COLUMNS)
        )

    def strip(self, docs: DataFrame, hashes: DataFrame) -> DataFrame:
        """Remove the lines currently indexed as common from `docs`, given their `hash_lines` output."""
        with materialized(self.common_lines(), "common-lines") as common_hashes:
            matched_lines = join_lookup(
                hashes, common_hashes, _HASH_COLUMNS, salt_from="id_key"
            )
            lines_to_drop = materialize(
                matched_lines.groupBy(*DOCUMENT_KEY).agg(
                    F.collect_set("line_no").alias("dropped")
                ),
                "drops",
            )
        joined = with_column_once(
            join_on_document_key(docs, lines_to_drop),
            "lines",
            _split_lines(F.col("row.text")),
        )
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        cleaned_text = F.array_join(
            F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]),
            "\n",
        )
        return unpack_row(
            joined,
            text=F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
                cleaned_text
            ),
            n_lines=F.size("lines").cast("long"),
            n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
        )

    def _read(self, runs: list[Run]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*[run.path for run in runs])

    def _merged(self, runs: list[Run]) -> DataFrame:
        return (
            self._read(runs)
            .groupBy(*_HASH_COLUMNS)
            .agg(F.sum("documents").alias("documents"))
        )

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        # The random suffix keeps a retry from colliding with the partial output of an interrupted write.
        run_name = (
            f"level-{level}-batches-{first_batch}-{last_batch}-{uuid.uuid4().hex}"
        )
        counts.sortWithinPartitions(*_HASH_COLUMNS).write.parquet(
            f"{self.folder}/{run_name}"
        )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4
) -> DataFrame:
    """Remove every line whose normalized form appears in at least `min_documents` documents.

    Returns every row with its remaining `text`, `n_lines` (before removal) and `n_dropped`. Texts are hashed
    once and loaded into a new `LineIndex` in `batches` batches; the batch count does not affect the result.

    A null or empty text counts as one empty line and is returned unchanged. Rows with the same id and text
    count as one document but are all returned; a null id is treated like any other id. Texts are never
    truncated. Output columns overwrite input columns of the same name. Empty input produces empty output.
    """
    spark = docs.sparkSession
    hashes = hash_lines(docs, min_length).withColumn(
        "batch", F.pmod(F.hash(*DOCUMENT_KEY), F.lit(batches))
    )
    with scratch_folder(spark, "line-index") as folder:
        hashes.write.partitionBy("batch").parquet(f"{folder}/hashes")
        hashes = spark.read.schema(hashes.schema).parquet(f"{folder}/hashes")
        index = LineIndex(spark, f"{folder}/runs", min_documents)
        for batch_id in range(batches):
            index.add(hashes.filter(F.col("batch") == batch_id))
        return index.strip(docs, hashes)
