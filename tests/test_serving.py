"""Tests for CSV exports, database loads and lookup layouts."""

from pathlib import Path

import pytest

from matchlake.errors import MissingInput
from matchlake.gold.tables import AGGREGATES, DETAIL, GOLD_TABLES, GoldTable
from matchlake.serving.csv_export import compare_export, get_latest_export, export_csv
from matchlake.serving.database import gold_export_database, qualified
from matchlake.serving.lookup import lookup_aggregates, write_layouts
from matchlake.sources.copy_csv import read_csv, read_records, write_csv
from matchlake.sources.table import Table
from tests.awkward import EDGE_CASE_NAMES
from tests.compare import collect_sorted_rows


def make_gold_df(spark, table: GoldTable, *lanes: str | None):
    """Build a DataFrame with one row per lane and fixed placeholder values in all other columns."""
    placeholders = {"string": 'É, "x"', "bigint": 7, "double": 1 / 3, "boolean": True}
    values = {
        field.name: placeholders[field.dataType.simpleString()]
        for field in table.schema
    }
    return spark.createDataFrame(
        [values | {"lane": lane} for lane in lanes], table.schema
    )


def write_gold_tables(lake, *lanes: str, tables=GOLD_TABLES) -> None:
    for table in tables:
        lake.gold.table(table).replace(
            make_gold_df(lake.spark, table, *lanes).coalesce(1)
        )


def test_csv_dialect(spark, lake):
    data = [
        (None, "", True, -1),
        (" a\\b ", 'say "hi", ok', False, None),
        ("x\ny", "#\r", None, 10**12),
    ]
    df = spark.createDataFrame(data, "a string, b string, c boolean, d bigint")
    assert write_csv(df.coalesce(1), lake.root / "csv") == 3
    records = [",,t,-1", ' a\\b ,"say ""hi"", ok",f,', '"x\ny",#\r,,1000000000000']
    (file,) = Path(lake.root.uri).glob("csv/part-*")
    assert file.read_bytes().decode() == "".join(f"{record}\n" for record in records)
    assert collect_sorted_rows(read_records(lake.root / "csv")) == [
        (record,) for record in sorted(records)
    ]


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, lake):
    names = [*EDGE_CASE_NAMES, "a,\r\nb", '"', "\\"]
    data = [
        (name, index % 2 == 0, 10.0**-index / 3, name)
        for index, name in enumerate(names)
    ]
    df = spark.createDataFrame(
        data, "first string, flag boolean, share double, last string"
    )
    write_csv(df, lake.root / "csv")
    assert collect_sorted_rows(
        read_csv(lake.root / "csv", df.schema)
    ) == collect_sorted_rows(df.replace("", None))


def test_export_requires_all_tables_and_supersedes_previous_export(lake):
    target = lake.root / "csv"
    write_gold_tables(lake, "TOP", tables=[DETAIL])
    with pytest.raises(MissingInput, match="matchup_intervals"):
        export_csv(lake.gold, target)
    assert not target.exists()
    write_gold_tables(lake, "TOP")
    previous_export = export_csv(lake.gold, target)
    write_gold_tables(lake, "MIDDLE", "BOTTOM")
    export_csv(lake.gold, target)
    latest_export = get_latest_export(target)
    assert latest_export.tables[DETAIL.name] == {"rows": 2, "columns": DETAIL.columns}
    assert (
        collect_sorted_rows(
            compare_export(lake.gold, latest_export), "read_rows", "changed_rows"
        )
        == [(2, 0)] * 3
    )
    assert (
        collect_sorted_rows(
            compare_export(lake.gold, previous_export), "read_rows", "changed_rows"
        )
        == [(1, 2)] * 3
    )


def test_lookup_reads_single_shard_and_matches_empty_patch(spark, lake):
    df = make_gold_df(spark, AGGREGATES, *(f"lane{n}" for n in range(40)))
    write_layouts(df.replace('É, "x"', "", "patch"), lake.root / "lookups")
    assert (
        lookup_aggregates(lake.root / "lookups", "patch_tier", "", 'É, "x"').count()
        == 40
    )
    result_df = lookup_aggregates(lake.root / "lookups", "pair_lane", 7, 7, "lane3")
    shard_file = result_df.selectExpr("input_file_name()").first()[0]
    files = Path(lake.root.uri).glob("lookups/pair_lane/*/part-*")
    other_files = [file for file in files if str(file) not in shard_file]
    for file in other_files:
        file.write_text("made unreadable for the test")
    assert other_files and collect_sorted_rows(result_df, "lane", "patch") == [
        ("lane3", "")
    ]
