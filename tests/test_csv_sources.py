"""CSV readers and writers on files holding awkward values.

The rows are made up for the test: separators, quotes and line breaks inside
text, empty text next to null, stray spaces and a no-break space.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from promolens.sources import csv
from promolens.sources.inventory import file_inventory

HEADER = "customer,last_purchase,previous_spend,mens,customer_location,dm_campaign\n"
LINES = [
    '1,"2 months",129.50,1,Urban,\n',
    '2,"",2.49,0," Suburbs ",4\n',
    '3,"note, with comma and ""quote""",2.50,,Rural ,\n',
    '4,"two\nlines",-2.50,1,,6\n',
]


@pytest.fixture()
def export(scratch):
    path = scratch / "web.csv"
    path.write_text(HEADER + "".join(LINES), encoding="utf-8")
    return str(path)


def test_strings_keep_text_and_tell_empty_from_null(spark, export):
    rows = {r.customer: r for r in csv.read_csv_strings(spark, export).collect()}
    assert len(rows) == 4
    assert rows["1"].previous_spend == "129.50" and rows["1"].dm_campaign is None
    assert rows["2"].last_purchase == "" and rows["2"].customer_location == " Suburbs "
    assert rows["3"].last_purchase == 'note, with comma and "quote"'
    assert rows["3"].customer_location == "Rural " and rows["3"].mens is None
    assert rows["4"].last_purchase == "two\nlines" and rows["4"].customer_location is None


def test_inferred_types(spark, export):
    df = csv.read_csv_inferred(spark, export)
    types = dict(df.dtypes)
    assert types["customer"] == "int" and types["previous_spend"] == "double"
    assert types["dm_campaign"] == "int" and types["last_purchase"] == "string"


def test_declared_by_position_and_by_name(spark, export):
    schema = T.StructType([
        T.StructField("customer_id", T.LongType()), T.StructField("last_purchase", T.StringType()),
        T.StructField("previous_spend", T.DecimalType(10, 0)), T.StructField("mens", T.IntegerType()),
        T.StructField("customer_location", T.StringType()), T.StructField("dm_campaign", T.StringType())])
    by_position = csv.read_csv_typed(spark, export, schema)
    assert by_position.columns[0] == "customer_id"
    money = {r.customer_id: r.previous_spend for r in by_position.collect()}
    assert money == {1: Decimal(130), 2: Decimal(2), 3: Decimal(3), 4: Decimal(-3)}
    renamed = T.StructType([T.StructField("customer", T.LongType())] + schema.fields[1:])
    shuffled = T.StructType(list(reversed(renamed.fields)))
    by_name = csv.read_csv_typed(spark, export, shuffled, bind="name")
    assert by_name.columns == renamed.fieldNames()
    assert sorted(r.customer for r in by_name.collect()) == [1, 2, 3, 4]


def test_tab_separator(spark, scratch):
    path = scratch / "app.tsv"
    path.write_text("customer\tchannel\n1\tApp, mobile\n2\t\n", encoding="utf-8")
    rows = sorted(csv.read_csv_delimited(spark, str(path)).collect())
    assert [tuple(r) for r in rows] == [("1", "App, mobile"), ("2", None)]


def test_headerless_round_trip_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([(5, Decimal("4498.1389")), (None, Decimal("1.5000")), (10, None)],
                               "campaign int, average_spend decimal(14,4)")
    out = str(scratch / "report")
    csv.write_csv(df, out)
    back = csv.read_csv_headerless(spark, out)
    assert back.columns == ["_c0", "_c1"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        [("5", "4498.1389"), (None, "1.5000"), ("10", None)], key=str)
    with pytest.raises(AnalysisException):
        csv.write_csv(df, out)
    assert csv.read_csv_headerless(spark, out).count() == 3


def test_written_text_reads_back_byte_for_byte(spark, scratch):
    values = ["", " lead", "trail ", "Rural ", 'q"uote', "a,b", "x\ny", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, text string")
    out = str(scratch / "text")
    csv.write_csv(df, out, header=True)
    back = {r.id: r.text for r in csv.read_csv_strings(spark, out).collect()}
    assert [back[str(i)] for i in range(len(values))] == values


def test_file_inventory_lists_only_matching_top_level_files(spark, scratch):
    (scratch / "a.csv").write_text("x\n1\n")
    (scratch / "b.txt").write_text("hello")
    (scratch / "sub").mkdir()
    (scratch / "sub" / "c.csv").write_text("x\n2\n")
    rows = file_inventory(spark, str(scratch)).collect()
    assert sorted(r.path.rsplit("/", 1)[-1] for r in rows) == ["a.csv", "b.txt"]
    sizes = {r.path.rsplit("/", 1)[-1]: r.size for r in rows}
    assert sizes == {"a.csv": 4, "b.txt": 5}
    only_csv = file_inventory(spark, str(scratch), "*.csv").collect()
    assert [r.path.rsplit("/", 1)[-1] for r in only_csv] == ["a.csv"]


@pytest.mark.parametrize("field, parallel", [
    ('"a, ""b"""', True), ('""', True), ('"two\nlines"', False), ('x"', False), ('x"",', False), ("a\rb", False)])
def test_a_file_is_split_among_tasks_unless_a_field_may_span_lines(spark, scratch, field, parallel):
    path = scratch / "export.csv"
    path.write_text("id,note\n" + f"1,{field}\n" + "".join(f"{i},text\n" for i in range(2, 2000)), encoding="utf-8", newline="")
    whole = csv.read_csv_strings(spark, str(path), multi_line=True).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        rows = csv.read_csv_strings(spark, str(path))
        assert (rows.rdd.getNumPartitions() > 1) == parallel
        assert sorted(rows.collect()) == sorted(whole) and len(whole) == 1999
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
