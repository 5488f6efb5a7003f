"""Business constants of the contact-fact build, gathered in one frozen object.

Every stage takes a :class:`FactConfig`; nothing reads the clock or a global.
``as_of`` is the exclusive upper date bound of the history window. Leave it as
``None`` to mean "today in UTC", resolved once when a plan is built, so that
two facts built from the same config see the same window.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace


def utc_today() -> _dt.date:
    return _dt.datetime.now(_dt.timezone.utc).date()


@dataclass(frozen=True)
class FactConfig:
    # First day of history that is scanned (inclusive).
    start: _dt.date = _dt.date(2024, 1, 1)
    # Exclusive upper bound; None means today (UTC).
    as_of: _dt.date | None = None
    # First day for which agent legs have start and end times.
    legs_start: _dt.date = _dt.date(2025, 7, 1)

    # Outsourcing vendors whose agent legs count; exact, case-sensitive names.
    vendors: tuple[str, ...] = ("AeC", "Almacontact", "KONECTA BR", "Konecta")
    # Legs whose upper-cased queue name matches this pattern are dropped.
    excluded_queue_regex: str = "CARGO"
    # Only inbound legs and bot sessions are kept.
    inbound: str = "inbound"

    # Ticket years kept by the first build (the second keeps every ticket from `start` on).
    claim_years: tuple[int, ...] = (2024, 2025, 2026)
    # Ticket tag lists matching either rule are dropped (both case-sensitive).
    excluded_tag_regex: str = "monoquebrado|multiquebrado"
    excluded_tag_like: str = "%project_child%"
    # The company's own system account, compared with the upper-cased agent name.
    system_agent: str = "SKYWARD AIRLINES"
    # Test tickets, matched in the upper-cased subject.
    test_subject_regex: str = "TEST GOPE"
    # Support groups, in either spelling and any case.
    support_group_regex: str = "(?i)SOPORTE|SUPORTE"
    # A ticket must take strictly more than this many whole seconds to solve.
    min_solve_seconds: int = 10
    # Contact forms excluded for every group but the exception group (upper-cased).
    excluded_forms: tuple[str, ...] = ("AGWS", "WEB DEVOLUCIONES", "URA", "SPECIAL SERVICES")
    # The one group that keeps only its own form.
    exception_group: str = "HVC KON BR"
    exception_form: str = "SPECIAL SERVICES"
    # Ticket language prefix that maps to the Brazilian market; anything else is SSC.
    brazil_language_like: str = "PT%"
    brazil_market: str = "BR"
    other_market: str = "SSC"
    # Vendor placeholder in a ticket's vendor list.
    no_factory: str = "NO_FACTORY"

    # Queue-profile vendor family: first matching LIKE pattern wins, else `unknown_label`.
    vendor_rules: tuple[tuple[str, str], ...] = (
        ("AMC%", "AMC"),
        ("KON_BR%", "KON_BR"),
        ("SUPORTE%", "SUPORTE"),
        ("FS_CC%", "FS_CC"),
        ("FS%", "FS"),
        ("EST_SOPORTE%", "ESTADO"),
        ("S02_EST%", "ESTADO"),
        ("KON%", "KON"),
        ("AEC%", "AEC"),
        ("LT%", "LT"),
        ("HVC_BLACK%", "HVC_BLACK"),
        ("LAE%", "LAE"),
    )
    # Queue-profile language: first matching LIKE pattern wins, else `unknown_label`.
    language_rules: tuple[tuple[str, str], ...] = (
        ("%PT", "PT"),
        ("%ES", "ES"),
        ("%EN", "EN"),
        ("KON_BR%", "PT"),
        ("SUPORTE%", "PT"),
        ("%BR", "PT"),
        ("%SSC", "ES"),
        (r"AIRLINE\_HELPCENTER", "PT"),
    )
    unknown_label: str = "S/I"
    # Queues left out of the queue profile: two LIKE patterns and six exact names.
    profile_excluded_like: tuple[str, ...] = ("%GSS%", "%CARGO%")
    profile_excluded_queues: tuple[str, ...] = (
        "EPA_TRIGGER",
        "SCRIPT_FS_CONSULT",
        "SCRIPT_CC_CONSULT",
        "SCRIPT_BAGGAGE_PROBLEM_TRANSFER",
        "AMC_SERVICIO_PAQUETES_FFP",
        "AMC_SERVICIO_PAQUETES_NFFP",
    )
    # A queue is busy when it has at least this many legs.
    busy_queue_rows: int = 100
    # Language of a busy queue that maps to the Brazilian zone.
    brazil_language: str = "PT"

    def window_end(self) -> _dt.date:
        """The exclusive end of the history window."""
        return self.as_of if self.as_of is not None else utc_today()

    def pinned(self) -> "FactConfig":
        """A copy whose `as_of` is fixed, so several plans share one window."""
        return self if self.as_of is not None else replace(self, as_of=utc_today())


DEFAULT_CONFIG = FactConfig()
