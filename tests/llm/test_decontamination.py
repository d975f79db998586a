"""Tests that decontamination flags verbatim benchmark items and only those variants with consistent slot values."""

from loglantern.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    with_templates,
)
from loglantern.sources.tables import local_table
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    capture_python_plan_nodes,
)
from tests.support import assert_same_rows, collect_tuples

# Synthetic question, not taken from a real benchmark.
QUESTION_TEMPLATE = (
    "{} gives {} a rope of {} {} and then {} cuts off {} {}, so how much has {} left?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Anna", "Ben", 12, "meters", "Ben", 3.5, "meters", "Ben"
)
PLAIN_ITEM_WORDS = random_words("item", 40)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, " ".join(PLAIN_ITEM_WORDS)),
    (3, "which gas do green plants take in"),
    (4, "yes or no"),
]
BENCHMARK_ITEMS += [(5, None), (6, ""), (None, " ".join(random_words("no id", 20)))]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return local_table(spark, items, "item_id long, text string")


def test_templates_have_typed_placeholders(spark):
    row = with_templates(
        documents(spark, ["Émile ran 1,200.5km; TWO laps cost $3 字典"]).select("text")
    ).first()
    assert (
        " ".join(row.template)
        == "<name> ran <number> <unit> <number> laps cost <unit> <number> 字 典"
    )


def test_flags_copies_and_consistent_variants(spark, either_size):
    filler = " ".join(random_words("around", 30))
    variant = QUESTION_TEMPLATE.format(
        "Omar", "Li", "seven", "feet", "Li", 2, "feet", "Li"
    )
    cases = {
        f"{filler} {BENCHMARK_ITEM} {filler}": (1, False),
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"): (1, False),
        f"{filler}. {variant}": (1, True),
        f"{variant} {QUESTION_TEMPLATE.format('Eve', 'Max', 9, 'cm', 'Max', 1, 'cm', 'Max')}": (
            1,
            True,
        ),
        BENCHMARK_ITEM.lower().replace("12", "40"): (1, True),
        QUESTION_TEMPLATE.format(
            "Omar", "Li", 7, "feet", "Sam", 2, "hours", "Kim"
        ): None,
        QUESTION_TEMPLATE.format(
            "Omar", "Omar", 7, "feet", "Omar", 2, "feet", "Omar"
        ): None,
        " ".join([filler, *PLAIN_ITEM_WORDS[10:23]]): (2, False),
        " ".join([filler, *PLAIN_ITEM_WORDS[10:22]]): None,
        " ".join(random_words("long", 100_000) + PLAIN_ITEM_WORDS): (2, False),
        "Quiz: Which gas do green plants take in?": (3, False),
        "which gas do green plants give off, yes or no": None,
        " ".join(random_words("no id", 20)): (None, False),
        filler: None,
    }
    rows_by_id = collect_by_id(
        flag_contamination(documents(spark, list(cases)), benchmark(spark))
    )
    rows = [rows_by_id[doc_id] for doc_id in range(len(cases))]
    actual = [
        (row["item_id"], row["reparameterised"]) if row["contaminated"] else None
        for row in rows
    ]
    assert actual == list(cases.values())
    assert (
        rows_by_id[0]["coverage"],
        rows_by_id[0]["n_items"],
        rows_by_id[7]["coverage"],
    ) == (1.0, 1, 13 / 40)


def test_filters_edge_cases_per_row_without_python_udfs(spark):
    rows = [(1, None), (2, ""), (None, "clean"), (3, "clean"), (3, "clean")]
    rows += [
        (None, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
        (4, BENCHMARK_ITEM),
    ]
    docs, clean_rows = documents(spark, rows), []
    assert not capture_python_plan_nodes(
        spark,
        lambda: clean_rows.extend(
            collect_tuples(drop_contaminated(docs, benchmark(spark)))
        ),
    )
    assert_same_rows(clean_rows, collect_tuples(documents(spark, rows[:5])))


def test_ties_resolve_to_lowest_item_id(spark):
    result = flag_contamination(
        documents(spark, [BENCHMARK_ITEM]),
        benchmark(spark, [(8, BENCHMARK_ITEM), (7, BENCHMARK_ITEM)]),
    )
    assert collect_tuples(result) == [(0, True, 2, 7, 1.0, False)]


def test_empty_tables(spark):
    assert flag_contamination(documents(spark, []), benchmark(spark)).count() == 0
    result = flag_contamination(
        documents(spark, [BENCHMARK_ITEM]), benchmark(spark, [])
    )
    assert collect_tuples(result) == [(0, False, 0, None, None, None)]
