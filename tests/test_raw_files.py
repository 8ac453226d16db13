from skein.plans.raw_files import import_raw_files

PERSON = "39, State-gov,77516, Bachelors,13, Never-married, Adm-clerical, Not-in-family, White, Male,2174,0,40, ?, <=50K"


def test_import_reports_what_the_tables_hold(spark, tmp_path):
    point = " ".join(map(str, range(58)))
    texts = {
        "friends": "7\t1,2,2\n8\t\n",
        "points": f"{point}\n  {point.replace(' ', chr(9))} \n1 2 3\n{point.replace('57', 'n/a')}\n",
        "census": f"{PERSON}\n{PERSON.replace(' State-gov', '')}\n",  # the second person has no workclass
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    report = import_raw_files(spark, *(str(tmp_path / n) for n in texts), out_dir=str(tmp_path / "tables"))
    found = {(r["source"], r["position"]): (r["filled"], r["total"]) for r in report.collect()}
    assert len(found) == 75
    assert found["friends", 0] == (2, 15.0) and found["friends", 1] == (3, 5.0)
    assert found["points", 0] == (2, 0.0) and found["points", 57] == (2, 114.0)
    assert found["census", 0] == (1, 39.0) and found["census", 1] == (1, 10.0) and found["census", 13] == (1, 2.0)
    rejected = spark.read.parquet(str(tmp_path / "tables" / "rejected_points")).collect()
    assert sorted(r["reason"] for r in rejected) == ["not_a_number", "wrong_field_count"]


def test_empty_files_fill_no_field(spark, tmp_path):
    for name in ("friends", "points", "census"):
        (tmp_path / name).write_text("")
    report = import_raw_files(spark, *(str(tmp_path / n) for n in ("friends", "points", "census")), out_dir=str(tmp_path / "t"))
    assert {(r["filled"], r["total"]) for r in report.collect()} == {(0, 0.0)}
