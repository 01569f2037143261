from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """id_key text_key column_0 key_0 data start end spans kept size copies rate weight term
    band fingerprint component_id kinds rank line_no n_lines_removed words seed label score
    n_tokens""".split()


@pytest.fixture(scope="session")
def documents(table) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for ``doc_id, text`` rows. All test text is synthetic."""

    def create_documents_df(rows: Iterable[tuple], clashing: bool = False) -> DataFrame:
        docs_df = table(rows, "doc_id long, text string")
        extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], lit("mine"))
        return docs_df.withColumns(extra_columns) if clashing else docs_df

    return create_documents_df
