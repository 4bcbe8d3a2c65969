"""Date settings for the warehouse and its reports. Nothing depends on the system clock."""

from dataclasses import asdict, dataclass, replace
from datetime import date

from rostermart.schemas import CALENDAR_END, CALENDAR_START

# Reporting year and as-of date for the standard reports.
REPORT_YEAR = 2024
REPORT_DATE = date(REPORT_YEAR, 12, 31)

# The month covered by the next CSV delivery.
DELIVERY_MONTH = date(REPORT_YEAR + 1, 1, 1)


@dataclass(frozen=True)
class Settings:
    """Settings for the month-end headcount snapshot range, the as-of date for ages, and the calendar."""

    first_snapshot_month: date = date(REPORT_YEAR, 1, 1)
    snapshot_months: int = 12
    ages_on: date = date(2025, 2, 28)
    calendar_start: date = CALENDAR_START
    calendar_end: date = CALENDAR_END
    fiscal_start_month: int = 1

    @classmethod
    def for_years(cls, start: int, end: int | None = None) -> "Settings":
        """Return the default settings with monthly snapshots for the given years, inclusive."""
        return cls(
            first_snapshot_month=date(start, 1, 1),
            snapshot_months=12 * ((end or start) - start + 1),
        )

    @classmethod
    def from_record(cls, record: dict) -> "Settings":
        """Deserialize the output of `as_record`, using defaults for missing fields."""
        return cls(
            **{
                name: date.fromisoformat(val) if isinstance(val, str) else val
                for name, val in record.items()
            }
        )

    def covering(self, month: date) -> "Settings":
        """Return a copy with the snapshot range extended as needed to include `month`."""
        first_month = self.first_snapshot_month
        offset = (month.year - first_month.year) * 12 + month.month - first_month.month
        if offset < 0:
            return replace(
                self,
                first_snapshot_month=month,
                snapshot_months=self.snapshot_months - offset,
            )
        return replace(self, snapshot_months=max(self.snapshot_months, offset + 1))

    def as_record(self) -> dict:
        """Return the settings as a JSON-serializable dict."""
        return {
            name: val.isoformat() if isinstance(val, date) else val
            for name, val in asdict(self).items()
        }


DEFAULT_SETTINGS = Settings()
