import time

from pyspark.sql import functions as F

from ticketry.functions.text import clean_text, cleaning_rules, combine_text, without_boilerplate
from ticketry.operators.features import term_counts


# Hand-worked inputs; the addresses, numbers and links are made up for the test.
CASES = [
    (None, ""),
    ("   ", ""),
    ("Stampante  BLOCCATA\nin città", "stampante bloccata in città"),
    ("a BEGIN:VCALENDAR\nx\nEND:VCALENDAR b", "a b"),
    ("logo [cid:img1] ok", "logo ok"),
    ("Disclaimer: private\nhelp", "help"),
    ("Tel: +00 000 000000\nhelp", "help"),
    ("Via Esempio 1\nhelp", "help"),
    ("un viaggio lungo", "un"),
    ("ask user@example.com now", "ask __email__ now"),
    ("see https://example.com/x now", "see __url__ now"),
    ("due 2024-01-31 ok", "due ok"),
    ("1234\x015678", "1234 5678"),
    ("x\x1cy", "x y"),
    ("èvia roma", "èvia roma"),
    ("ATTENZIONE: mittente esterno\r\nguasto", "guasto"),
    ("this e-mail is private\nguasto", "guasto"),
    ("vai su WWW.Example.com/A?b=1 ora", "vai su __url__ ora"),
    ("uno [cid:x\ny] due", "uno due"),
    ("interno 1234567", "interno 1234567"),
]


def test_hand_worked_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "id int, t string")
    got = {r["id"]: r["c"] for r in df.select("id", clean_text(F.col("t")).alias("c")).collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_combined_text_laws(spark, sf001):
    t = spark.read.parquet(f"{sf001}/tickets.parquet")
    out = t.select(combine_text(F.col("subject"), F.col("symptom")).alias("text")).collect()
    for r in out:
        assert not r["text"].startswith(" ") and not r["text"].endswith(" ") and "  " not in r["text"]


def test_term_count_laws(spark):
    df = spark.createDataFrame([(1, "aa bb aa x cc"), (2, "à è"), (3, ""), (4, None), (5, "città città")],
                               "row_id long, text string")
    counts = {(r["row_id"], r["term"]): r["count"] for r in term_counts(df, F.col("text")).collect()}
    assert counts[(1, "aa")] == 2 and counts[(1, "aa bb")] == 1 and counts[(1, "aa cc")] == 1
    assert counts[(5, "città")] == 2 and counts[(5, "città città")] == 1
    assert not any(k[0] in (2, 3, 4) for k in counts)
    uni = sum(v for (rid, term), v in counts.items() if rid == 1 and " " not in term)
    bi = sum(v for (rid, term), v in counts.items() if rid == 1 and " " in term)
    assert (uni, bi) == (4, 3)


def test_long_words_are_cleaned_in_linear_time(spark):
    """A made-up attachment without spaces: a mail address must not be looked for from each of its characters."""
    df = spark.createDataFrame([("x" * 300_000 + " a@b.cd-e@f.gh",)], "t string")
    begin = time.monotonic()
    assert df.select(clean_text(F.col("t")).alias("c")).first()["c"] == "x" * 300_000 + " __email__ __email__"
    assert time.monotonic() - begin < 15


def test_rules_are_skipped_only_on_texts_that_they_cannot_change(spark):
    """Made-up texts with letters that regexes take for i, s and k regardless of case."""
    texts = ["D\u0131SCLAIMER x\ny", "di\u017fclaimer z\nq", "TH\u0130\u017f message \u0131s x\nq", "BEG\u0131N:vCalendar a END:VCALENDAR b", "[C\u0130D:x]y",
             "HTTP\u017f://a b", "Mob\u0131le: 123 456 789 0 x", "WWW.Example-Corp.te\u017ft/x y\nz", "Fax 123 4567\nok", "nothing to remove"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    plain, skipped = F.col("t"), []
    for pattern, replacement, signs in cleaning_rules():
        plain = F.regexp_replace(plain, pattern, replacement)
        skipped += signs
    assert len(skipped) > 7 and all(skipped)
    rows = df.select(plain.alias("plain"), without_boilerplate(F.col("t")).alias("cleaned")).collect()
    assert [r["cleaned"] for r in rows] == [r["plain"] for r in rows]
    assert [r["cleaned"] for r in rows][:-1] != texts[:-1] and rows[-1]["cleaned"] == texts[-1]
