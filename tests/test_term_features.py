"""Which patterns are searched for when only some terms of the rule conditions are asked for."""

from __future__ import annotations

import pytest

from binsift.operators import matching as M
from binsift.plans import jobs


@pytest.mark.parametrize("job", ["match_imports", "match_overlay", "match_version_info_terms"])
def test_terms_that_read_no_match_search_for_no_pattern(spark, small, monkeypatch, job):
    searched, probe_rows = [], M.probe_rows

    def noted(samples, compiled, modes=("anchored",), patterns=None, keep=None):
        searched.append(patterns)
        return probe_rows(samples, compiled, modes, patterns, keep)

    monkeypatch.setattr(M, "probe_rows", noted)
    getattr(jobs, job)(spark, small)
    assert searched == [[]]
