"""Test helpers: synthetic rows and independent reference implementations for expected results."""

import pytest

pytest.register_assert_rewrite("tests.support.duck")
