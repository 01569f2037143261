"""Small tables dense in edge cases: nulls, duplicates, hot keys, extreme IDs and malformed text.

All data, including the corruption, is synthetic.
"""

import random
from datetime import datetime, timedelta

USER_IDS = [1] * 15 + list(range(2, 30)) + [0, -5, 2**63 - 1, -(2**63)]
MERCHANT_IDS = [100] * 8 + list(range(101, 116)) + [0, -1, 2**40]
ITEM_IDS = [7] * 20 + list(range(10, 130)) + [0, -3, 2**62]
CATEGORY_IDS = [1, 2, 3, 10, 20, -4]
VALID_DAYS = ["1111"] * 8 + [
    "0101",
    "0228",
    "0301",
    "0520",
    "1031",
    "1105",
    "1110",
    "1112",
    "1231",
]
ODD_DAYS = [
    "0229",
    "0931",
    "0000",
    "1300",
    "9999",
    "520",
    "-520",
    "+520",
    "11-11",
    "１１１１",
    "",
]
MALFORMED_DAYS = [" 1111", "1111 ", "1110\n", "1" * 240]
ACTIONS = [0] * 4 + [2] * 6 + [1, 1, 3, 3, -1, 9]
AGES = [*range(10), -1, 27]
GENDERS = [0, 0, 1, 1, 2, -1]
EDGE_CASE_FIELDS = [
    "NULL",
    "?",
    " 7",
    "7 ",
    "+7",
    "-7",
    "-",
    "007",
    "7.0",
    '7"',
    "1e3",
    "9" * 19,
]
EDGE_CASE_FIELDS += ["７", "😀"]
MIDNIGHT = datetime(2023, 11, 11)


def tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)

    def sample_values(*domains: list) -> tuple:
        return tuple(
            None if rng.random() < 0.04 else rng.choice(domain) for domain in domains
        )

    def make_action(
        days: list[str] = VALID_DAYS * 3 + ODD_DAYS + MALFORMED_DAYS,
    ) -> tuple:
        return sample_values(
            USER_IDS, ITEM_IDS, CATEGORY_IDS, MERCHANT_IDS, [5, 6], days, ACTIONS
        )

    def make_profile() -> tuple:
        return sample_values(USER_IDS[12:-4] + [999], AGES, GENDERS)

    def make_pair() -> tuple:
        return sample_values(
            USER_IDS + [998], MERCHANT_IDS + [997], [0, 0, 0, 1, -1, 2]
        )

    def make_feed_record(record_id: int) -> tuple:
        hours = rng.choice([-24, -1, 0, 0, 1, 24])
        event_time = MIDNIGHT + timedelta(hours=hours, seconds=rng.randrange(2))
        delay = timedelta(
            hours=rng.choice([-1, 0, 0, 24, 72]), microseconds=rng.randrange(2)
        )
        return (
            record_id,
            event_time + delay,
            *sample_values([event_time]),
            *make_action(),
        )

    def make_profile_update(update_id: int) -> tuple:
        updated_at = MIDNIGHT - timedelta(days=rng.randrange(3))
        user_id = rng.choice([*range(1, 12), 500, 501])
        return (
            update_id,
            user_id,
            updated_at,
            rng.random() < 0.3,
            *sample_values(AGES, GENDERS),
        )

    def make_tree_votes(row_id: int) -> tuple:
        num_trees = rng.choice([3, 5, 7])
        fold = rng.randrange(4)
        votes = [
            rng.choice([1, 1, -1, -1, 0, None, 2])
            for _ in range(rng.randrange(num_trees + 2))
        ]
        label = -1 if fold == 3 else rng.choice([1, -1, 0, 2])
        return (
            row_id,
            rng.choice(USER_IDS),
            rng.choice(MERCHANT_IDS),
            num_trees,
            fold,
            label,
            *sample_values([votes]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    def make_csv_line(header: str, row: tuple) -> str:
        fields = ["" if value is None else str(value) for value in row]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        line = ",".join(fields)
        truncated = ",".join(fields[:-1])
        malformed_lines = [
            "",
            ",,",
            header,
            ";".join(fields),
            truncated,
            f"{line},",
            f"{line},x",
        ]
        return rng.choice(malformed_lines) if rng.random() < 0.15 else line

    def make_csv(file_id: int, header: str, rows: list[tuple]) -> list[tuple]:
        lines = [header, *(make_csv_line(header, row) for row in rows)]
        return [(file_id, line_no, text) for line_no, text in enumerate(lines, start=1)]

    log_header = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
    csv_days = VALID_DAYS * 2 + ODD_DAYS
    return {
        "user_log": add_duplicates([make_action() for _ in range(2000)]),
        "user_info": add_duplicates([make_profile() for _ in range(40)]),
        "train_pairs": add_duplicates([make_pair() for _ in range(150)]),
        "test_pairs": add_duplicates([make_pair()[:2] for _ in range(80)]),
        "log_feed": add_duplicates([make_feed_record(i) for i in range(900)]),
        "profile_updates": add_duplicates([make_profile_update(i) for i in range(40)]),
        "tree_votes": [make_tree_votes(i) for i in range(400)],
        "log_lines": make_csv(
            1, log_header, [make_action(csv_days) for _ in range(900)]
        )
        + make_csv(
            2, "1,7,1,100,5,1111,2", [make_action(csv_days) for _ in range(300)]
        ),
        "info_lines": make_csv(
            3, "user_id,age_range,gender", [make_profile() for _ in range(60)]
        ),
        "pair_lines": make_csv(
            4, "user_id,merchant_id,label", [make_pair() for _ in range(90)]
        )
        + make_csv(
            5, "label,merchant_id,user_id,label", [make_pair()[::-1] for _ in range(40)]
        )
        + make_csv(6, "user_id,merchant_id,prob", [make_pair() for _ in range(40)])
        + make_csv(7, "user_id,Merchant_id,label", [make_pair() for _ in range(5)]),
    }
