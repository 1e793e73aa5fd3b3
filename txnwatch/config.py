"""Thresholds and window sizes for the fraud rules."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Hop:
    """End-exclusive sliding windows of ``size_ms``, starting at every multiple of ``slide_ms``."""

    size_ms: int
    slide_ms: int

    def __post_init__(self) -> None:
        if self.slide_ms <= 0 or self.size_ms <= 0 or self.size_ms % self.slide_ms:
            raise ValueError(
                f"a window's size must be a positive multiple of its slide: {self}"
            )

    @classmethod
    def of_seconds(cls, size: int, slide: int) -> "Hop":
        return cls(size * 1000, slide * 1000)


@dataclass(frozen=True)
class Rules:
    """Configuration for the four fraud rules. Risk scores range from 0 to 100."""

    # HIGH_AMOUNT: a single transfer or cash-out exceeds the threshold.
    amount_threshold: float = 200_000.0
    amount_per_risk_point: float = 2_000.0

    # RAPID_FIRE: a sender's transaction count exceeds the limit in a sliding window.
    rapid_window_seconds: int = 60
    rapid_slide_seconds: int = 10
    rapid_count_limit: int = 3
    rapid_risk_per_transaction: float = 20.0

    # DRAIN_ACCOUNT: outflow exceeds a fraction of the maximum balance in a sliding window.
    drain_window_seconds: int = 600
    drain_slide_seconds: int = 60
    drain_share: float = 0.8
    drain_risk: float = 90.0

    # TYPE_PATTERN: a transfer's receiver cashes out at least a fraction of it within a time limit.
    cash_out_seconds: int = 300
    cash_out_share: float = 0.9
    cash_out_risk: float = 85.0

    def __post_init__(self) -> None:
        if self.amount_per_risk_point <= 0 or self.drain_share <= 0:
            raise ValueError("amount_per_risk_point and drain_share must be positive")
        if min(self.rapid_hop.size_ms, self.drain_hop.size_ms, self.cash_out_ms) < 0:
            raise ValueError("time spans must not be negative")

    @property
    def rapid_hop(self) -> Hop:
        return Hop.of_seconds(self.rapid_window_seconds, self.rapid_slide_seconds)

    @property
    def drain_hop(self) -> Hop:
        return Hop.of_seconds(self.drain_window_seconds, self.drain_slide_seconds)

    @property
    def cash_out_ms(self) -> int:
        return self.cash_out_seconds * 1000

    @property
    def reach_seconds(self) -> int:
        """Maximum time between two transactions that contribute to the same alert."""
        return max(
            self.rapid_window_seconds, self.drain_window_seconds, self.cash_out_seconds
        )


DEFAULT_RULES = Rules()

# Watermark delay: how long a stream waits for out-of-order events before closing a window.
DEFAULT_DELAY_SECONDS = 5
