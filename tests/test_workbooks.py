"""Test that workbook data round-trips through ingestion and that invalid files are rejected."""

import pyarrow as pa
import pytest

from tests import samples
from tests.comparison import assert_rows_equal, run_reference_sql
from tests.samples import make_product, sale
from tests.workbook_samples import make_invalid_drops, drop, build_xlsx, make_workbook
from tillroll.errors import InputError
from tillroll.plans.workbooks import queries
from tillroll.schema import BUSINESS_COLUMNS, FEEDS, PRODUCTS, WORKBOOK_DROPS
from tillroll.sources import workbooks, xlsx

PRODUCT_ROWS = [
    make_product(0, 101, " padded ", price="12.5"),
    {},
    make_product(0, 102.5, None, " ", "1,299"),
]
FIRST_ROWS = [
    sale(1, customer_name='Ñ, "x" & <y>\n'),
    sale(1),
    {},
    sale(2, price=None, quantity=-0.5),
]
SECOND_ROWS = [sale(3, phone=5550101234.0, product_id=101, transaction_date=45997)]


@pytest.fixture(scope="module")
def drops_dir(tmp_path_factory):
    full_workbook = make_workbook(PRODUCT_ROWS, FIRST_ROWS, SECOND_ROWS)
    drops = [
        drop(1, full_workbook),
        drop(2, full_workbook),
        drop(3, make_workbook(second=[sale(4)], without=["discount"])),
        *make_invalid_drops(),
    ]
    return samples.write_tables(
        tmp_path_factory.mktemp("drops"), {WORKBOOK_DROPS: drops}
    )


def test_decodes_all_cell_types():
    header = "".join(f'<c t="str"><v>{name}</v></c>' for name in "abcdefga")
    cells = """<c><v>1.01E+2</v></c><c><v>0.10000000000000001</v></c><c t="b"><v>1</v></c><c t="e"><v>#N/A</v></c>
               <c t="s"><v>0</v></c><c s="3"/><c><f>A1</f><v>1e-7</v></c><c><v>8</v></c>"""
    shared_strings = "<si><t>one_x000D_two</t><rPh><t>hint</t></rPh></si>"
    content = build_xlsx(
        {"S": f'<row>{header}</row><row><c s="1"/></row><row>{cells}</row>'},
        shared_strings,
    )
    layout = xlsx.SheetLayout("S", 1, tuple("abcdefgz"))
    (decoded,) = xlsx.decode_batches(
        [layout], [pa.record_batch({"drop_id": [1], "content": [content]})]
    )
    summary, row = decoded.to_pylist()
    assert (summary["data_rows"], row["sheet_row"]) == (1, 3)
    assert row["cells"] == [
        "101",
        "0.1",
        "TRUE",
        "#N/A",
        "one\rtwo",
        None,
        "0.0000001",
        None,
    ]


@pytest.mark.parametrize(
    "damaged_row",
    # Synthetic corruption: an out-of-range row number, a missing shared string, and an invalid numeric value.
    [
        f'<row r="{10**30}"><c><v>1</v></c></row>',
        '<row><c t="s"><v>7</v></c></row>',
        "<row><c><v>x</v></c></row>",
    ],
)
def test_corrupt_sheet_marks_file_unreadable(damaged_row):
    drops = pa.record_batch(
        {"drop_id": [1], "content": [build_xlsx({"S": damaged_row})]}
    )
    (decoded,) = xlsx.decode_batches([xlsx.SheetLayout("S", 1, ("a",))], [drops])
    assert decoded["status"].to_pylist() == [xlsx.UNREADABLE]


def test_each_sheet_of_each_drop_is_validated(spark, drops_dir):
    checks = {
        row[:2]: row[2:]
        for row in queries.check_workbook_drops(spark, drops_dir).collect()
    }
    assert len(checks) == 3 * 8
    assert checks[1, "PRODUCT DETAILS"] == (
        "ok",
        2,
        4,
        "price|category|product_name|product_id",
        True,
    )
    assert checks[2, "RETAIL DATA 1"] == (
        "ok",
        3,
        16,
        "|".join(reversed(BUSINESS_COLUMNS)),
        True,
    )
    assert checks[3, "RETAIL DATA 1"][:3] == ("ok", 0, 15)
    assert {checks[key] for key in checks if 91 <= key[0] <= 94} == {
        ("unreadable", None, None, None, False)
    }
    assert checks[95, "RETAIL DATA 2"] == ("missing", None, None, None, False)
    assert checks[95, "PRODUCT DETAILS"] == (
        "ok",
        1,
        4,
        "price|category|product_name|product_id",
        False,
    )


def test_transactions_are_ingested_unchanged_and_rejections_are_recorded(
    spark, drops_dir, tmp_path
):
    def make_expected_row(drop_id, feed_index, sheet_row, record):
        return (
            drop_id,
            FEEDS[feed_index],
            sheet_row,
            *[record[name] for name in BUSINESS_COLUMNS],
        )

    stringified_sale = sale(
        3, phone="5550101234", product_id="101", transaction_date="45997"
    )
    expected = [make_expected_row(3, 1, 6, sale(4, discount=None))]
    for drop_id in (1, 2):
        expected += [
            make_expected_row(drop_id, 0, row_number, row)
            for row_number, row in enumerate(FIRST_ROWS, start=4)
            if row
        ]
        expected.append(make_expected_row(drop_id, 1, 6, stringified_sale))
    assert_rows_equal(
        queries.ingest_workbook_transactions(spark, drops_dir, str(tmp_path)).collect(),
        expected,
    )

    rejection_reasons = dict(
        spark.read.parquet(f"{tmp_path}/rejected_drops")
        .select("drop_id", "reason")
        .collect()
    )
    assert rejection_reasons == {
        **dict.fromkeys(range(91, 95), "unreadable"),
        95: "missing sheet RETAIL DATA 2",
    }


def test_products_are_ingested_unchanged(spark, drops_dir):
    rows = [(5, "101", " padded ", "Electronics", 12.5), (7, "102.5", None, " ", None)]
    expected = [(drop_id, *row) for drop_id in (1, 2) for row in rows]
    assert_rows_equal(
        queries.ingest_workbook_products(spark, drops_dir).collect(), expected
    )


def test_ingests_workbook_files_from_directory(spark, tmp_path):
    for input_dir in (tmp_path / "absent", tmp_path):
        with pytest.raises(InputError, match="no workbooks"):
            queries.ingest_workbook_transactions(spark, str(input_dir))
    (tmp_path / "north").mkdir()
    (tmp_path / "north" / "week 1.xlsx").write_bytes(make_workbook(first=[sale(1)]))
    (tmp_path / "south.xlsx").write_bytes(make_workbook(second=[sale(2)]))
    (tmp_path / "notes.txt").write_text("not a workbook")
    ingested_df = queries.ingest_workbook_transactions(spark, str(tmp_path)).select(
        "drop_id", "transaction_id"
    )
    assert_rows_equal(ingested_df.collect(), [(1, "T1"), (2, "T2")])


def test_each_drop_is_priced_independently(spark, tmp_path):
    example = samples.worked_example()
    other_prices = {
        **example,
        PRODUCTS: [make_product(1, "104", price=None), make_product(2, "x", price=8.0)],
    }
    failed_payment_only = {
        **example,
        FEEDS[0]: example[FEEDS[0]][2:3],
        FEEDS[1]: [],
        PRODUCTS: [],
    }
    tables_by_drop = {1: example, 2: example, 3: other_prices, 4: failed_payment_only}

    drops, expected = make_invalid_drops(), []
    for drop_id, tables in tables_by_drop.items():
        drops.append(
            drop(
                drop_id,
                make_workbook(tables[PRODUCTS], *[tables[feed] for feed in FEEDS]),
            )
        )
        renumbered_tables = {
            name: [
                {**row, "row_id": sheet_row}
                for sheet_row, row in enumerate(tables[name], start=first_row)
            ]
            for name, first_row in ((PRODUCTS, 5), (FEEDS[0], 4), (FEEDS[1], 6))
        }
        expected_fact = run_reference_sql(
            "build_flat_fact",
            samples.write_tables(tmp_path / f"run{drop_id}", renumbered_tables),
        )
        expected += [(drop_id, *row.values()) for row in expected_fact.to_pylist()]

    data_dir = samples.write_tables(tmp_path / "in", {WORKBOOK_DROPS: drops})
    assert_rows_equal(
        queries.workbooks_to_flat_fact(spark, data_dir, f"{tmp_path}/out").collect(),
        expected,
    )
    exported_df = spark.read.csv(f"{tmp_path}/out/published/flat_fact", header=True)
    assert exported_df.count() == len(expected) and not {"email", "phone"} & set(
        exported_df.columns
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/audit/raw_transactions").count()
        == 3 * 11 + 1
    )


def test_empty_input_produces_no_sales(spark, empty_dir):
    assert queries.workbooks_to_flat_fact(spark, empty_dir).count() == 0


def test_every_file_in_directory_is_ingested_or_rejected(spark, tmp_path):
    (tmp_path / "in/.old").mkdir(parents=True)
    for i, file_name in enumerate(("a.xlsx", "b.Xlsx", "_north.xlsx", ".old/c.xlsx")):
        (tmp_path / "in" / file_name).write_bytes(make_workbook(first=[sale(i)]))
    (tmp_path / "in/cut.xlsx").touch()
    ingested_df = queries.ingest_workbook_transactions(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    )
    assert sorted(row.transaction_id for row in ingested_df.collect()) == ["T0", "T1"]
    rejected_rows = spark.read.parquet(f"{tmp_path}/out/rejected_drops").collect()
    assert sorted(row.file_name.rpartition("/")[2] for row in rejected_rows) == [
        "_north.xlsx",
        "c.xlsx",
        "cut.xlsx",
    ]


def test_decoder_emits_only_requested_rows_in_bounded_batches(monkeypatch):
    def decode(layouts) -> list[pa.RecordBatch]:
        return list(xlsx.decode_batches(layouts, [drops]))

    drops = pa.record_batch(
        {
            "drop_id": [1, 2],
            "content": [make_workbook(PRODUCT_ROWS, FIRST_ROWS * 3, SECOND_ROWS)] * 2,
        }
    )
    (full_batch,) = decode(workbooks.SHEETS)
    assert [
        len(batch)
        for batch in decode(workbooks.SUMMARY_ONLY_LAYOUTS)
        + decode(workbooks.PRODUCT_ONLY_LAYOUTS)
    ] == [6, 10]
    monkeypatch.setattr(xlsx, "BATCH_ROWS", 4)
    assert (
        pa.concat_batches(batches := decode(workbooks.SHEETS)) == full_batch
        and max(map(len, batches)) == 4
    )
