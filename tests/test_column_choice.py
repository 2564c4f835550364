"""Choosing columns and values of tables whose columns vary."""

from trackspark.operators.cleaning import select_numeric
from trackspark.sources.catalog import distinct_values, drop_index_column, select_existing


def test_columns_and_values(spark):
    rows = [(1, 2.0, "b", True, 5), (2, None, "a", None, 6), (3, 1.0, None, False, 7), (4, 1.0, "b", False, 7)]
    table = spark.createDataFrame(rows, "row_index long, Tempo double, Artist string, Licensed boolean, row_id int")
    assert drop_index_column(table).columns == ["Tempo", "Artist", "Licensed", "row_id"]
    assert drop_index_column(table.withColumnRenamed("row_index", "Unnamed: 0")).columns == ["Tempo", "Artist", "Licensed", "row_id"]
    assert drop_index_column(table.select("Artist")).columns == ["Artist"]
    assert select_existing(table, ["Artist", "missing", "Tempo"]).columns == ["Artist", "Tempo"]
    assert select_numeric(table) == ["Tempo"]
    assert [r[0] for r in distinct_values(table, "Artist").collect()] == ["a", "b"]
    assert [r[0] for r in distinct_values(table, "Tempo").collect()] == [1.0, 2.0]
