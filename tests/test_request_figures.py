"""Cards of every member and the dashboard's own figures, against requests and worked values."""

import pytest

from panelkit.operators import reports, requests
from tests import small_panel

MEMBERS = [e[0] for e in small_panel.ENTITIES if e[2]]


@pytest.fixture(scope="module")
def asked(spark):
    """One made-up request for each member and indicator, over the default window."""
    v, e, i = small_panel.frames(spark)
    wanted = [(m, x[0]) for m in MEMBERS for x in small_panel.INDICATORS]
    rows = [(n, m, None, None, x, None, None) for n, (m, x) in enumerate(wanted)]
    return wanted, requests.RequestScope(small_panel.requests(spark, rows), v, e, i)


def test_every_member_gets_the_cards_of_its_request(asked):
    wanted, scope = asked
    cards = {(r["entity"], r["indicator"]): r.asDict() for r in reports.every_member_report_cards(
        scope.pnl, scope.entities, scope.indicators).collect()}
    assert sorted(cards) == sorted(wanted)
    for query in (reports.kpi_summary, reports.gap_labels, reports.rank_summary):
        for row in query(scope).collect():
            row = row.asDict()
            card = cards[wanted[row.pop("request_id")]]
            assert row == {k: card[k] for k in row}


def test_dashboard_figures_read_missing_values_as_zero(asked):
    wanted, scope = asked
    found = {(*wanted[r["request_id"]], r["measure"], r["entity"]): r["value"]
             for r in requests.dashboard_parity_figures(scope).collect()}
    assert found["PL", "GHG_PC", "focus_change", "PL"] == -10.0
    assert found["MT", "GHG_PC", "focus_change", "MT"] == 0.0
    assert found["SE", "REN_SHARE", "focus_change", "SE"] == -100.0
    assert found["PL", "REN_SHARE", "peer_change", "PL"] == -2.7
    assert found["CZ", "REN_SHARE", "focus_rank", "CZ"] == 1
    assert found["MT", "REN_SHARE", "focus_rank", "MT"] == 2
    assert found["CZ", "REN_SHARE", "distance", "SE"] == 51.0
    assert found["CZ", "REN_SHARE", "distance", "CZ"] is None
    assert len(found) == len(wanted) * (3 + len(MEMBERS))


def test_dashboard_ranks_keep_no_list_of_means_beside_every_peer(asked, capsys):
    requests.dashboard_parity_figures(asked[1]).explain()
    windows = [x for x in capsys.readouterr().out.split("\n") if "windowspecdefinition" in x]
    assert windows and not any("collect_set" in x for x in windows)
