"""Tests for the library. All log data is synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
