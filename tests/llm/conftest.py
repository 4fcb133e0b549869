from itertools import count

import pytest


@pytest.fixture
def as_tables(tmp_path):
    """Provide a function that writes named DataFrames to a new directory and returns its path."""
    counter = count()

    def write_tables(**tables):
        data_dir = tmp_path / f"tables{next(counter)}"
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")
        return str(data_dir)

    return write_tables
