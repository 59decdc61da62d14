from datetime import date, datetime


from radlens.functions.dates import age_in_years, parse_iso_date, wall_clock_micros
from radlens.functions.modality import normalize_modality
from radlens.functions.text import count_mentions, mentions_any, words
from radlens.functions.timing import turnaround_hours


def test_parse_iso_date(spark):
    cases = [("2024-06-03", date(2024, 6, 3)), (" 2024-06-03 ", date(2024, 6, 3)),
             ("\t2024-06-03\n", date(2024, 6, 3)), ("2025-02-30", None), ("31/12/2024", None),
             ("2024/07/15", None), ("N/A", None), ("", None), (None, None), ("2024-6-3", None),
             ("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None), ("20240603", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r.d for r in df.select(parse_iso_date("s").alias("d")).collect()]
    assert got == [e for _, e in cases]


def test_normalize_modality_is_exact(spark):
    codes = ["XR", "XRAY", "X-RAY", "CT", "MRI", "MR", "US", "ULTRASOUND",
             "ct", " CT", "CT ", "Mri", "PET", "NM", "MG", "", None]
    expected = ["XRAY", "XRAY", "XRAY", "CT", "MRI", "MRI", "US", "US"] + ["OTHER"] * 9
    df = spark.createDataFrame([(c,) for c in codes], "m string")
    assert [r.g for r in df.select(normalize_modality("m").alias("g")).collect()] == expected


def test_turnaround_hours_whole_minutes_wall_clock(spark):
    cases = [
        (datetime(2025, 1, 1, 10, 1, 0), datetime(2025, 1, 1, 10, 0, 59), 1 / 60),
        (datetime(2025, 1, 1, 10, 0, 59), datetime(2025, 1, 1, 10, 0, 0), 0.0),
        (datetime(2025, 1, 2, 0, 10), datetime(2025, 1, 1, 23, 50), 20 / 60),
        (datetime(2025, 1, 1, 11, 30), datetime(2025, 1, 1, 12, 0), -0.5),
        # across a daylight-saving change the wall-clock difference counts
        (datetime(2025, 3, 9, 3, 30), datetime(2025, 3, 9, 1, 30), 2.0),
    ]
    df = spark.createDataFrame([(r, o) for r, o, _ in cases], "r timestamp_ntz, o timestamp_ntz")
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [x.h for x in df.select(turnaround_hours("r", "o").alias("h")).collect()]
        assert got == [h for _, _, h in cases]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wall_clock_micros_is_zone_free(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 9, 2, 30, 0, 123456),)], "t timestamp_ntz")
    values = set()
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        values.add(df.select(wall_clock_micros("t").alias("m")).first().m)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = int((datetime(2025, 3, 9, 2, 30, 0, 123456) - datetime(1970, 1, 1)).total_seconds() * 1e6)
    assert values == {expected}


def test_age_in_years(spark):
    cases = [(date(2000, 2, 29), date(2001, 2, 28), 0), (date(2000, 2, 29), date(2001, 3, 1), 1),
             (date(2000, 6, 15), date(2010, 6, 15), 10), (date(2000, 6, 15), date(2010, 6, 14), 9),
             (date(2000, 6, 1), date(1999, 6, 1), -1), (date(2000, 6, 1), date(1999, 5, 31), -2)]
    df = spark.createDataFrame([(b, a) for b, a, _ in cases], "b date, a date")
    assert [r.y for r in df.select(age_in_years("b", "a").alias("y")).collect()] == [y for *_, y in cases]


def test_text_matching(spark):
    df = spark.createDataFrame([("Effusion and EFFUSION; effusioneffusion",), ("none",), (None,), ("",)], "t string")
    rows = df.select(count_mentions("t", "effusion").alias("n"),
                     mentions_any("t", ["FUSION"]).alias("hit"),
                     words("t").alias("w")).collect()
    assert [r.n for r in rows] == [4, 0, None, 0]
    assert [r.hit for r in rows] == [True, False, None, False]
    assert rows[0].w == ["effusion", "and", "effusion", "effusioneffusion"]
    assert rows[2].w == []


def test_words_split_on_digits_and_keep_accents(spark):
    df = spark.createDataFrame([("Épanchement 3cm, côté-droit",)], "t string")
    assert df.select(words("t").alias("w")).first().w == ["épanchement", "cm", "côté", "droit"]
