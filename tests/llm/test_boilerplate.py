"""Test that lines on too many of a host's pages are removed and other lines keep their order."""

import pytest

from barwright.llm import skew
from barwright.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import assert_extra_columns_preserved, make_documents_df

LONG_PAGE = "\n".join(f"line {i}" for i in range(20_000))

PAGES = [
    # For host "shop", "Menu" appears on four of ten pages, "Sale" on three and "Twice" on two.
    (0, "Menu\nfirst\n\nSale\n  Menu\t\r", "ka", "shop"),
    (1, "Menu\nsecond\n\nSale", "ka", "shop"),
    (2, "Sale\n\nMenu", "ka", "shop"),
    (3, "Menu", "ka", "shop"),
    (4, "Twice\n\nTwice\nTwice", "ka", "shop"),
    (5, "Twice\nTwice\nmenu", "ka", "shop"),
    (6, None, None, "shop"),
    (7, "", "ka", "shop"),
    (8, "eighth", "ka", "shop"),
    (None, "nameless", "ka", "shop"),
    (10, "Menu\nblog one", "ka", "blog"),
    (11, "Menu\nblog two", "ka", "blog"),
    *[(20 + i, f"Footer\nhostless {i}", "ka", None) for i in range(3)],
    *[(30, LONG_PAGE, "ka", "mirror")] * 2,
    (31, LONG_PAGE + "\nown", "ka", "mirror"),
]

EXPECTED_CHANGES = {
    0: ("first\n\nSale", 5, 2),
    1: ("second\n\nSale", 4, 1),
    2: ("Sale\n", 3, 1),
    3: ("", 1, 1),
    6: (None, 0, 0),
    **{20 + i: (f"hostless {i}", 2, 1) for i in range(3)},
    30: ("", 20_000, 20_000),
    31: ("own", 20_001, 20_000),
}


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, 0])
def test_removes_only_lines_above_max_ratio_per_host(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = remove_boilerplate(make_documents_df(spark, PAGES), max_ratio=0.3).collect()

    text_by_id = {page[0]: page[1] for page in PAGES}
    assert len(rows) == len(PAGES)
    for row in rows:
        text = text_by_id[row.doc_id]
        expected = EXPECTED_CHANGES.get(row.doc_id) or (text, text.count("\n") + 1, 0)
        assert (row.text, row.n_lines, row.n_removed_lines) == expected
        assert_extra_columns_preserved(row, "n_lines")


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(make_documents_df(spark, [])).collect() == []
