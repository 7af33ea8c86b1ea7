"""Room for the columns that an operator makes for itself, whatever other columns its input has."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, *own: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with its columns named ``own`` renamed, and what gives them their names back."""
    renamed = {c: f"{c}-{uuid.uuid4().hex}" for c in docs.columns if c.lower() in own}
    back = {new: old for old, new in renamed.items()}
    return docs.withColumnsRenamed(renamed), lambda found: found.withColumnsRenamed(back)
