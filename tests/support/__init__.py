"""Test data, brute-force reference implementations of the jobs, and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
