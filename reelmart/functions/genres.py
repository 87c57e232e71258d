"""Parse and format the pipe-delimited genre lists used in input and output data."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    collect_set,
    sort_array,
    split,
    when,
)

# The genre delimiter in movie files, and the placeholder for a movie with no genres.
GENRE_SEPARATOR = "|"
NO_GENRES = "(no genres listed)"


def split_genres(listed: Column) -> Column:
    """Split a genre list into an array of names, preserving order, whitespace and case."""
    return array_remove(
        array_remove(split(listed, f"[{GENRE_SEPARATOR}]"), ""), NO_GENRES
    )


def concat_genres(genre: Column | str) -> Column:
    """Aggregate a group's distinct genres into a delimited list in code point order; null if there are none."""
    names = sort_array(collect_set(genre))
    return when(array_size(names) > 0, array_join(names, GENRE_SEPARATOR))
