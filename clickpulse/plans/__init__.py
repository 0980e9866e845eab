"""Jobs over an archive folder: each reads the tables it needs from the folder
and returns its result as a DataFrame."""

from importlib import resources


def result_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns (``<name>.sql`` beside the
    jobs), over the archive tables registered as views under their own
    names. Used to test the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def has_result_sql(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()
