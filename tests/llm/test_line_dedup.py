import random
from os.path import commonprefix

from martwright.llm import line_dedup
from martwright.llm.line_dedup import dedup_lines, drop_repeated_lines
from martwright.llm.tables import stored
from tests.helpers import to_multiset, collect_tuples, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)


def within_one_edit(a, b):
    shorter, longer = sorted((a, b), key=len)
    prefix_length = len(commonprefix([a, b]))
    return longer[prefix_length + 1 :] == shorter[prefix_length + (len(a) == len(b)) :]


def brute_force_dedup(rows):
    seen_lines = []
    for doc_id, text in sorted(rows):
        lines, deduped_lines = text.split("\n"), []
        for line in lines:
            if not line.strip() or not any(
                within_one_edit(line, other) for other in seen_lines
            ):
                deduped_lines.append(line)
            if line.strip():
                seen_lines.append(line)
        yield doc_id, "\n".join(deduped_lines), len(lines) - len(deduped_lines)


def apply_random_edit(rng, line):
    position = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
    inserted = rng.choice(["", "a", "\U0001f600"])
    return line[:position] + inserted + line[position + rng.randint(0, 1) :]


def test_dedup_lines_matches_brute_force(spark, monkeypatch):
    rng, lines = random.Random(1), ["", "  "] * 20
    for length in [*range(1, 70), 255, 256, 257, 4095, 4096, 70_000]:
        original = "".join(rng.choices("abé ", k=length))
        single_edits = [apply_random_edit(rng, original) for _ in range(5)]
        lines += [
            original,
            original,
            *single_edits,
            *(apply_random_edit(rng, line) for line in single_edits),
        ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::150])) for n in range(150)]

    plans = []
    monkeypatch.setattr(
        line_dedup,
        "stored",
        lambda df: plans.append(get_physical_plan(df)) or stored(df),
    )
    result = dedup_lines(documents(spark, rows))
    assert to_multiset(result) == to_multiset(brute_force_dedup(rows))
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    line = random_text(random.Random(2), 50)[:288].ljust(288, "x")
    edits = ("", 1), ("#", 0), ("%", 1)
    single_edits = [
        line[:n] + inserted + line[n + num_deleted :]
        for n in range(len(line))
        for inserted, num_deleted in edits
    ]
    double_edits = [
        f"{line[:n]}{char}{char}{line[n:]}"
        for n, char in zip((0, 100, 144, 288), "1234")
    ]
    rows = [(1, line), (2, "\n".join(single_edits)), (3, "\n".join(double_edits))]
    assert to_multiset(dedup_lines(documents(spark, rows))) == to_multiset(
        brute_force_dedup(rows)
    )
    assert list(brute_force_dedup(rows))[1:] == [
        (2, "", len(single_edits)),
        (3, rows[2][1], 0),
    ]


def test_edge_case_rows_are_unchanged(spark):
    result = dedup_lines(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCS), "lines_removed", "line", "place"
        )
    )
    assert to_multiset(result.select("doc_id", "text", "lines_removed")) == to_multiset(
        (*r, 0) for r in EDGE_CASE_DOCS
    )
    assert_conflicting_columns_preserved(result)


def test_exempts_short_lines_and_drops_emptied_documents(spark):
    rows = [
        (1, "header\n }\nfirst"),
        (2, "header\n }\nsecond\nsecond!"),
        (3, "header\n\nfirst"),
    ]
    rows += [(None, "first"), (4, ""), (5, None)]
    deduped_df = drop_repeated_lines(documents(spark, rows), min_chars=2)
    assert collect_tuples(deduped_df.sort("doc_id")) == [
        (None, "first"),
        (1, "header\n }"),
        (2, " }\nsecond"),
        (4, ""),
        (5, None),
    ]
