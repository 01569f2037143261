"""Synthetic marketplace test data, small enough to compute expected results by hand."""

from pathlib import Path

from tests.support import write_text

# User 4 has the unknown age code, 5 a null age, 6 a null gender, 7 the unknown gender code,
# and 9 no profile.
PROFILE_LINES = """user_id,age_range,gender
1,1,0
2,3,1
3,4,0
4,0,1
5,,1
6,5,
7,2,2
8,,
10,8,0
11,7,0""".splitlines()

LOG_LINES = """user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type
1,100,10,500,7,1111,2
1,100,10,500,7,1111,2
1,101,11,500,7,1110,0
1,101,11,500,,1111,3
2,100,10,500,7,1111,1
2,200,20,600,8,1111,2
3,200,20,600,8,1111,2
3,200,20,600,8,0520,3
4,200,20,600,8,1111,2
5,300,30,700,9,1111,2
6,300,30,700,9,1111,2
7,100,10,500,7,1111,2
8,300,30,700,9,1111,3
9,300,30,700,,1111,2
10,101,11,500,7,1111,2
11,100,10,500,7,1111,0
11,100,10,500,7,1110,2""".splitlines()

PAIR_LINES = """user_id,merchant_id,label
1,500,1
2,500,0
3,600,0
4,600,-1
5,700,1
7,500,
9,700,0
10,600,0""".splitlines()

HOT_ITEMS = ["1:100,4", "2:300,4", "3:200,3", "4:101,2"]
YOUNG_MERCHANTS = ["商家id:500,次数:5", "商家id:700,次数:4", "商家id:600,次数:1"]
BUYER_SHARES = [
    "性别:0,比例:0.75",
    "性别:1,比例:0.25",
    "年龄段:1,比例:0.25",
    "年龄段:3,比例:0.25",
    "年龄段:4,比例:0.25",
    "年龄段:8,比例:0.25",
]
FEATURE_LINES = [
    "1,500,1,1,0,3,2,2,2,1,0,2,0",
    "2,500,0,3,1,1,1,1,1,0,1,0,0",
    "3,600,0,4,0,2,1,1,2,0,0,1,1",
    "4,600,-1,0,1,1,1,1,1,0,0,1,0",
    "5,700,1,,,1,1,1,1,0,0,1,0",
    "9,700,0,,,,,0,,0,0,0,0",
    "10,600,0,8,0,,,0,,0,0,0,0",
]


def _parse_csv_lines(lines: list[str], text_at: int | None = None) -> list[tuple]:
    def parse_field(index: int, field: str) -> int | str | None:
        return None if not field else field if index == text_at else int(field)

    return [
        tuple(
            parse_field(*indexed_field) for indexed_field in enumerate(line.split(","))
        )
        for line in lines[1:]
    ]


LOG_ROWS = _parse_csv_lines(LOG_LINES, text_at=5)
PROFILE_ROWS = _parse_csv_lines(PROFILE_LINES)
PAIR_ROWS = _parse_csv_lines(PAIR_LINES)


def write_input_files(directory: Path) -> tuple[str, str, str]:
    """Write the log, profile and pair CSV files and return their paths."""
    return (
        write_text(directory / "log.csv", LOG_LINES),
        write_text(directory / "profiles.csv", PROFILE_LINES),
        write_text(directory / "pairs.csv", PAIR_LINES),
    )
