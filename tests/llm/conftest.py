import pytest

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="session")
def corpus(spark):
    """Invented documents: long ones, copies, near copies, shared passages,
    short, empty and null texts, repeated rows and ids, and a null id."""
    import random

    draw = random.Random(5)
    text = lambda n: " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))
    passage, base = text(60), text(120)
    rows = [(i, text(draw.randrange(30, 200)), draw.choice(["en", "fr"]), f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, f"{text(20)}\n{passage}\t{text(15)}", "en", "s1") for i in range(8)]
    rows += [(200 + i, base, "en", "s2") for i in range(5)]
    rows += [(300 + i, base.replace(base.split()[20 * i + 5], "changed", 1), "fr", None) for i in range(5)]
    rows += [(400 + i, f"{text(8)}\none line\nsecond line\nthird line\nlast line {i}", "en", "s3") for i in range(4)]
    rows += [(500, None, None, "s1"), (501, "", "en", "s1"), (502, " \t\n", "en", None), (503, "two Words", "en", "s0"), (504, "TWO words", "en", "s0")]
    rows += [(200, base, "en", "s2"), (7, text(90), "en", "s1"), (None, passage, "en", "s1"), (600, text(9000), "en", "s0"), (601, "same " * 300, "en", "s0")]
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, source string, key int, row string").repartition(3)
