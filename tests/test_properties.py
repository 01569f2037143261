"""Property-based tests: core operators match a pure Python reference regardless of partitioning."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.operators import activity, demographics, popularity
from shoptide.sources.schemas import LOG, PROFILES
from tests.support import assert_same_rows

IDS = st.sampled_from([1, 2, 3, 4, None])
DAYS = st.sampled_from(["1111", "1111", "0520", "1111 ", None])
ACTIONS = st.sampled_from([2, 2, 0, 1, 3, 7, None])
LOGS = st.lists(
    st.tuples(IDS, IDS, IDS, IDS, IDS, DAYS, ACTIONS), min_size=30, max_size=60
)
AGES = st.sampled_from([1, 3, 4, 0, 27, None])
GENDERS = st.sampled_from([0, 1, 2, None])
PROFILE_TABLES = st.lists(st.tuples(IDS, AGES, GENDERS), min_size=3, max_size=8)
PROPERTY_TEST_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@PROPERTY_TEST_SETTINGS
@given(log=LOGS, profiles=PROFILE_TABLES, partitions=st.integers(1, 5))
def test_young_merchants_matches_reference(table, log, profiles, partitions):
    complete_profiles = [profile for profile in profiles if None not in profile]
    excluded_users = {user for user, age, _ in complete_profiles if age in (0, 4)}
    expected = Counter(
        merchant
        for user, _, _, merchant, _, day, action in log
        if day == "1111" and action in (1, 2, 3) and user not in excluded_users
    )
    input_dfs = table(log, LOG).repartition(partitions), table(profiles, PROFILES)
    assert_same_rows(popularity.young_merchants(*input_dfs).collect(), expected.items())


@PROPERTY_TEST_SETTINGS
@given(log=LOGS, profiles=PROFILE_TABLES, partitions=st.integers(1, 5))
def test_buyer_demographics_matches_reference(table, log, profiles, partitions):
    buyers = {user for user, *_, day, action in log if (day, action) == ("1111", 2)} - {
        None
    }
    counts = Counter(
        bucket
        for user, age, gender in profiles
        if user in buyers and age not in (None, 0) and gender not in (None, 2)
        for bucket in [("age_range", age), ("gender", gender)]
    )
    expected = [(*bucket, n, 2 * n / counts.total()) for bucket, n in counts.items()]
    input_dfs = table(log, LOG).repartition(partitions), table(profiles, PROFILES)
    assert_same_rows(demographics.buyer_demographics(*input_dfs).collect(), expected)


@PROPERTY_TEST_SETTINGS
@given(log=LOGS, partitions=st.integers(1, 5))
def test_pair_activity_matches_reference(table, log, partitions):
    events_by_pair = defaultdict(list)
    for user, item, category, merchant, _, day, action in (
        row for row in log if None not in row
    ):
        events_by_pair[user, merchant].append((item, category, day, action))
    expected = []
    for pair, events in events_by_pair.items():
        *columns, actions = zip(*events, strict=True)
        distinct_counts = [len(set(column)) for column in columns]
        expected.append(
            (*pair, len(events), *distinct_counts, *map(actions.count, range(4)))
        )
    actual_df = activity.pair_activity(table(log, LOG).repartition(partitions))
    assert_same_rows(actual_df.collect(), expected)
