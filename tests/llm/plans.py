"""Helpers for finding shuffles of full documents in an operator's physical plan."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles whose input includes a document's `record`, directly or as a `first` aggregate."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\b(?:record|first)#", plan.getvalue()))
