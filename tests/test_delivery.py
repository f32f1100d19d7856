"""Delivered files are taken in whole or not at all."""

from pathlib import Path

from aerostar.sources.delivery import FINE_ROWS, STAGED, take_in_files
from aerostar.sources.store import TableStore


def test_each_file_is_loaded_whole_or_refused_with_a_reason(spark, scratch):
    # Made-up deliveries; site names hold quotes, commas and line breaks.
    files = {
        "good.csv": 'Date,Latitude,Longitude,AERONET_Site,AOD_Value\n2020-01-02,1.5,2.5,"say ""hi"",\nthere",0.25\n,,,"",0.5\n',
        "other_order.csv": "AOD_Value,note,Longitude,Latitude,Date\n1.0,extra,2.5,1.5,2020-01-02\n",
        "short_row.csv": "Date,Latitude,Longitude\n2020-01-02,1.5,2.5\n2020-01-03,1.5\n",
        "long_row.csv": "Date,Latitude,Longitude\n2020-01-02,1.5,2.5,9\n2020-01-03,1.5,2.5\n",
        "short_row_no_date.csv": "Latitude,Longitude\n1.5\n",
        "no_date.csv": "Latitude,Longitude\n1.5,2.5\n",
        "bad_value.csv": "Date,Latitude,Longitude\n2020-01-02,north,2.5\n",
        "only_header.csv": "Date,Latitude,Longitude\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        Path(scratch, name).write_text(text, newline="")
    store = TableStore(spark, f"{scratch}/store")
    announced = {name: f"{scratch}/{name}" for name in [*files, "late.csv"]}
    found = {r["file"]: tuple(r)[1:] for r in take_in_files(spark, announced, store).collect()}
    assert found == {
        "good.csv": ("loaded", 2, 0.75), "other_order.csv": ("loaded", 1, 1.0), "short_row.csv": ("unreadable", 0, 0.0),
        "long_row.csv": ("unreadable", 0, 0.0), "short_row_no_date.csv": ("unreadable", 0, 0.0),
        "no_date.csv": ("missing_columns", 0, 0.0), "bad_value.csv": ("unreadable", 0, 0.0),
        "only_header.csv": ("loaded", 0, 0.0), "empty.csv": ("missing_columns", 0, 0.0), "late.csv": ("absent", 0, 0.0)}
    staged = store.read(STAGED)
    assert staged.columns == ["file", *FINE_ROWS.names]
    rows = {(r["file"], r["AERONET_Site"], r["Longitude"], str(r["Date"])) for r in staged.collect()}
    assert rows == {("good.csv", 'say "hi",\nthere', 2.5, "2020-01-02"), ("good.csv", "", None, "None"),
                    ("other_order.csv", None, 2.5, "2020-01-02")}


def test_a_new_delivery_replaces_the_last(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for day in "12":
        Path(scratch, f"{day}.csv").write_text(f"Date,Latitude,Longitude\n2020-01-0{day},1,2\n")
        take_in_files(spark, {day: f"{scratch}/{day}.csv"}, store)
        assert [r["file"] for r in store.read(STAGED).collect()] == [day]
    assert take_in_files(spark, {}, store).count() == 0 == store.read(STAGED).count()
