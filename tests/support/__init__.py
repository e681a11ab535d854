"""Shared test data, pure-Python reference implementations and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
