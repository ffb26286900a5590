"""Readers of the raw inputs and writers of stored tables."""

from reviewhouse.sources.raw import RawInputs, read_inferred, read_input, read_pushed
from reviewhouse.sources.sinks import (
    add_part,
    added_parts,
    forget_previous,
    overwrite_table,
    read_parts,
    read_table,
    register_view,
    save_table,
)

__all__ = [
    "RawInputs",
    "add_part",
    "added_parts",
    "forget_previous",
    "overwrite_table",
    "read_inferred",
    "read_input",
    "read_parts",
    "read_pushed",
    "read_table",
    "register_view",
    "save_table",
]
