"""Test suite for stallbook."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
