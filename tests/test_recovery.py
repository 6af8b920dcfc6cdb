"""Actions mended from rejected input.  All lines and posts, broken on purpose, are made up for the test."""

from datetime import datetime

from shoplens.plans import jobs
from shoplens.sources.tables import table_schema

LINES = [
    "7,click,5,s,c,one, two, three,2024-03-10 10:00:00.5",  # commas in the text
    "7,click,6,s,c,text,10/03/2024 11:05",  # day first
    "7,hover,0,s,c,a,b,31/12/2023 23:59",  # both
    "7,click,5,10/03/2024 11:06",  # legacy layout
    "7,click,5,s,c,text,2024-03-10 12:00:00",  # was never rejected
    "7,click,5,s,c,text,31/02/2024 11:05",
    "7,click,5,s,c,text,1/03/2024 11:05",
    "x,click,5,s,c,one, two,2024-03-10 10:00:00",
    "7,click,5,s,10/03/2024 11:05",
    "",
]
POST = '{"user_author_id": %s, "action": "click", "button_product_id": "8", "date": %s}'
POSTS = [
    POST % (3, '"2024-03-11 09:00:00"'),
    POST % (3, "1710147600"),  # was never rejected
    POST % (3, '"1710147600"'),
    POST % (3, '"2024-02-30 09:00:00"'),
    POST % ('"x"', '"2024-03-11 09:00:00"'),
    '{"action": "click", "date": "2024-03-11 09:00:00"}',
    "{",
]


def test_only_clear_rejects_come_back_and_only_once(spark, tmp_path, lake):
    tables = {
        "behavior_lines": [("behavior/a.txt", i, line) for i, line in enumerate(LINES)] + [("behavior/b.txt", 0, LINES[0])],
        "behavior_messages": [(datetime(2024, 3, 11, 9), body) for body in POSTS],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, table_schema(name)).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = [
        ("file", 7, "click", 5, datetime(2024, 3, 10, 10, 0, 0, 500_000)),
        ("file", 7, "click", 5, datetime(2024, 3, 10, 10, 0, 0, 500_000)),
        ("file", 7, "click", 5, datetime(2024, 3, 10, 11, 6)),
        ("file", 7, "click", 6, datetime(2024, 3, 10, 11, 5)),
        ("file", 7, "hover", 0, datetime(2023, 12, 31, 23, 59)),
        ("webhook", 3, "click", 8, datetime(2024, 3, 11, 9)),
    ]
    for _ in range(2):
        assert sorted(map(tuple, jobs.recover_rejected_actions(spark, str(tmp_path), lake).collect())) == sorted(want)
    assert jobs.behavior_log_rejects(spark, str(tmp_path), lake).count() == len(LINES)
