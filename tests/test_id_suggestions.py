"""Compare batch id suggestions with a brute-force pairwise search."""

import random
from collections import defaultdict

import pytest

from stockaudit.operators import near_match
from stockaudit.queries.analysis import batch_id_suggestions
from stockaudit.queries.audit_sql import IS_MALFORMED, SLOT_KEY
from tests.builders import write_input_files, make_stock_row, values
from tests.comparison import run_sql
from tests.odd_tables import generate_edge_case_tables


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_suggestions(data_dir):
    id_rows = run_sql(
        data_dir,
        f"""SELECT DISTINCT [material_id, grid_value, stock_category] AS slot, batch_id, {IS_MALFORMED} AS is_malformed
        FROM batch_stock WHERE {SLOT_KEY} || batch_id IS NOT NULL""",
    ).to_pylist()
    valid_ids_by_slot = defaultdict(list)
    for row in id_rows:
        if not row["is_malformed"]:
            valid_ids_by_slot[tuple(row["slot"])].append(row["batch_id"])
    suggestions = []
    for row in id_rows:
        if row["is_malformed"]:
            distances = [
                (edit_distance(row["batch_id"], valid_id), valid_id)
                for valid_id in valid_ids_by_slot[tuple(row["slot"])]
            ]
            distance, nearest_id = min(
                (pair for pair in distances if pair[0] <= 2), default=(None, None)
            )
            suggestions.append((*row["slot"], row["batch_id"], nearest_id, distance))
    return sorted(suggestions, key=repr)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case stock, one slot of many similar synthetic ids, one of long ids, and many with one id pair."""
    rng = random.Random(2)

    def random_string(max_length):
        return "".join(rng.choices("AB1 é😀", k=rng.randrange(max_length + 1)))

    def add_typo(text):
        position = rng.randrange(len(text) + 1)
        return text[:position] + random_string(1) + text[position + rng.randrange(2) :]

    similar_ids = [random_string(6).replace(" ", "C") + "A1" for _ in range(250)]
    similar_ids += [
        random_string(6) + rng.choice(["A1", "A", "1", "1A", ""]) for _ in range(250)
    ]
    long_ids = ["Q" * 60 + suffix for suffix in ("A1", "BA1", " A1", "1A", "xyzA")]
    rows = [
        make_stock_row(material_id="crowd", batch_id=batch_id)
        for batch_id in similar_ids
    ]
    rows += [
        make_stock_row(material_id="long", batch_id=batch_id) for batch_id in long_ids
    ]
    for slot in map(str, range(400)):
        valid_id = random_string(9).replace(" ", "C") + "A1"
        rows += [
            make_stock_row(material_id=slot, batch_id=batch_id)
            for batch_id in (valid_id, add_typo(add_typo(valid_id)))
        ]
    return write_input_files(
        tmp_path_factory.mktemp("ids"),
        batch_stock=generate_edge_case_tables()["batch_stock"] + rows,
    )


def test_suggestions_match_brute_force(spark, data_dir):
    expected = brute_force_suggestions(data_dir)
    assert {row[-1] for row in expected} == {1, 2, None}
    assert values(batch_id_suggestions(spark, data_dir), "*") == expected


@pytest.mark.parametrize("limit", [0, 10**6], ids=["all indexed", "all paired"])
def test_suggestions_do_not_depend_on_which_slots_are_indexed(
    spark, data_dir, monkeypatch, limit
):
    monkeypatch.setattr(near_match, "MAX_PAIRED_GROUP", limit)
    assert values(
        batch_id_suggestions(spark, data_dir), "*"
    ) == brute_force_suggestions(data_dir)


def test_intermediate_row_count_scales_linearly_for_slot_with_long_ids(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_with_remainders = near_match._with_remainders

    def spy_with_remainders(df):
        row_counts.append(original_with_remainders(df).count())
        return original_with_remainders(df)

    monkeypatch.setattr(near_match, "_with_remainders", spy_with_remainders)
    for size in (1_000, 2_000):
        prefixes = ["Q" * 290 + f"{i:08d}" for i in range(size)]
        rows = [
            make_stock_row(batch_id=prefix + suffix)
            for prefix in prefixes
            for suffix in ("A1", "ZZ")
        ]
        suggestions_df = batch_id_suggestions(
            spark, write_input_files(tmp_path / str(size), batch_stock=rows)
        )
        assert values(suggestions_df, "suggested_id", "edit_distance") == [
            (prefix + "A1", 2) for prefix in prefixes
        ]
    assert row_counts[0] < 20 * 2_000 and row_counts[1] < 2.5 * row_counts[0]
