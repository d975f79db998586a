"""Test corpus builders and shared single-machine reference implementations."""

import random
import re
import string

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row node a b word count id_key text_key score kept spans toxic start size lines block slot batch".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_document_table(rows):
    """Build an Arrow table of documents from texts (assigned IDs from 0) or tuples of leading column values."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row)) | {"n_chars": row[1] and len(row[1]) or 0}
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    return spark.createDataFrame(with_conflicting_columns(make_document_table(rows)))


def records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df, key_col="doc_id"):
    return {row[key_col]: row for row in records(df)}


def random_words(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def ascii_lower(text):
    return text.translate(_ASCII_LOWER)


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))


def connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def capture_python_plan_nodes(spark, action):
    """Run `action` and return the Python execution nodes in the physical plans of all queries it triggers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    baseline_id = status_store.executionsList().last().executionId()
    action()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        baseline_id + 1, status_store.executionsList().last().executionId() + 1
    )
    assert execution_ids
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    return re.findall(r"EvalPython|InArrow|InPandas", "".join(plans))
