"""Fault injection for simulating a crash during a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from ledgerscope.sources import files


@contextmanager
def crash(after_publishing: bool = False):
    """Inject and expect a crash just before or after the block's first commit is published."""
    original_publish = files.publish_text

    def simulate_crash(*args):
        if after_publishing:
            original_publish(*args)
        raise OSError("simulated crash")

    with patch.object(files, "publish_text", simulate_crash), pytest.raises(
        Exception, match="simulated"
    ):
        yield
