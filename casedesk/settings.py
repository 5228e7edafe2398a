"""Run configuration. Plans never read the system clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import date, datetime, timezone
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Configuration parameters for a run.

    Attributes:
        now: extraction timestamp of the tables; treated as UTC if naive.
        zone: the desk's local time zone, in which business timestamps are stored.
        department: the work group whose cases the desk handles.
        focal_analyst: analyst assigned regulated cases that request a transfer; None to disable.
        excluded_case_ids: cases excluded from the worklist.
        leave_out_withheld: whether the classification omits cases of analysts being replaced.
        backlog_after: number of business days a case may wait before it counts as backlog.
        calendar_start: first date of the business calendar.
        calendar_end: last date of the business calendar (inclusive).
    """

    now: datetime = datetime(2026, 6, 10, 14, tzinfo=timezone.utc)
    zone: str = "America/Sao_Paulo"
    department: str = "GESTÃO DE REDE NACIONAL"
    focal_analyst: str | None = "ZELINA TARVOQUE"
    excluded_case_ids: tuple[int, ...] = ()
    leave_out_withheld: bool = True
    backlog_after: int = 5
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2030, 12, 31)

    @property
    def utc_now(self) -> datetime:
        """`now` as a naive UTC datetime, matching the audit columns."""
        return self._clock("UTC")

    @property
    def local_now(self) -> datetime:
        """`now` as a naive datetime in the desk's time zone."""
        return self._clock(self.zone)

    @property
    def today(self) -> date:
        """The date of `now` in the desk's time zone."""
        return self.local_now.date()

    def _clock(self, time_zone: str) -> datetime:
        aware_now = (
            self.now if self.now.tzinfo else self.now.replace(tzinfo=timezone.utc)
        )
        return aware_now.astimezone(ZoneInfo(time_zone)).replace(tzinfo=None)


DEFAULTS = Settings()
