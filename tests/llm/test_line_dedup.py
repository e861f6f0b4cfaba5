import random
from collections import Counter, defaultdict

from adloom.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    assert_columns_preserved,
    count_row_occurrences,
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_executed_plan, settings

FOOTER = "All rights are reserved here"


def expected(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[lower_ascii(line.strip(" \t\n\x0b\x0c\r"))].add(doc_id)

    def should_keep(doc_id, line):
        key = lower_ascii(line.strip(" \t\n\x0b\x0c\r"))
        return (
            len(key) < 20
            or len(doc_ids_by_line[key]) < 3
            or doc_id == max(doc_ids_by_line[key] - {None})
        )

    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        result[
            doc_id,
            None if text is None else "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return result


def run_line_dedup(spark, rows):
    return count_row_occurrences(
        drop_repeated_lines(documents(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )


def test_repeated_line_is_kept_only_in_highest_doc_id(spark):
    rows = [
        (1, f"a\n {FOOTER.upper()}\r\nb\n{FOOTER}\n"),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [(1, "a\nb\n", 5, 2), (2, "", 1, 1), (3, f"{FOOTER}\n{FOOTER}", 2, 0)]
    )


def test_thresholds_count_distinct_documents_and_code_points(spark):
    two_doc_line = "held by two documents only"
    short_line = "é" * 19
    min_length_line = "😀" * 20
    accented_line = "é" * 25
    rows = [
        (1, f"{two_doc_line}\n{two_doc_line}\n{accented_line.upper()}"),
        (1, two_doc_line),
        (2, f"{two_doc_line}\n{accented_line}"),
        (3, accented_line),
    ]
    rows += [(doc_id, f"{short_line}\n{min_length_line}") for doc_id in (4, 5, 6)]
    result = run_line_dedup(spark, rows)
    assert result == expected(rows)
    assert {doc_id for doc_id, _, _, n_dropped in result if n_dropped} == {4, 5}


def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark):
    rng = random.Random(1)
    line_pool = [generate_text(seed, 6) for seed in range(150)]
    rows = [
        (doc_id, "\n".join([*rng.choices(line_pool, k=3), FOOTER]))
        for doc_id in range(120)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, f"x\n{FOOTER}"),
        (7, f"{FOOTER}\ny"),
        rows[3],
    ]
    rows += [(8, "\n".join([FOOTER, "z"] * 50_000))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_line_dedup(spark, rows) == expected(rows)


def test_preserves_other_columns_and_uses_no_python_udfs(spark):
    result = drop_repeated_lines(documents(spark, [(1, "a")]))
    assert_columns_preserved(result, "n_dropped")
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert not run_line_dedup(spark, [])
