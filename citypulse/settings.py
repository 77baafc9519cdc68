"""Business rules of the telemetry jobs, kept as data.

Thresholds, the alert rule order and the hour ranges live here so that a
deployment can tune them without touching any transformation.  The defaults are
the rules the city's batch job has always applied.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ValidationRules:
    """Plausibility ranges; ``between`` bounds are inclusive."""

    latitude_range: tuple[float, float] = (-90.0, 90.0)
    longitude_range: tuple[float, float] = (-180.0, 180.0)
    # Sensor statuses accepted by validation (exact, case-sensitive text).
    known_statuses: tuple[str, ...] = ("ACTIVE", "MAINTENANCE", "OFFLINE")
    # Status whose sensors count as active in the zone counts.
    active_status: str = "ACTIVE"
    temperature_range: tuple[float, float] = (-50.0, 60.0)
    humidity_range: tuple[float, float] = (0.0, 100.0)
    # Pressure must be strictly above this value.
    pressure_floor: float = 800.0
    min_vehicle_count: int = 0
    speed_range: tuple[float, float] = (0.0, 200.0)
    min_population: int = 0
    # Area must be strictly above this value.
    area_floor: float = 0.0


@dataclass(frozen=True)
class FeatureRules:
    """Hour ranges and extreme-weather limits used by the sensor metrics."""

    # Part-of-day names by inclusive hour range; any other hour is the last name.
    night_hours: tuple[int, int] = (0, 5)
    morning_hours: tuple[int, int] = (6, 11)
    afternoon_hours: tuple[int, int] = (12, 17)
    evening_name: str = "Evening"
    # Rush hours (inclusive hour ranges).
    peak_hours: tuple[tuple[int, int], ...] = ((7, 9), (17, 19))
    # Extreme weather: strictly below / above these values.
    cold_limit: float = 0.0
    heat_limit: float = 35.0
    wind_limit: float = 50.0
    # Value given to text features when the stamp cannot be read.
    unknown: str = "Unknown"


@dataclass(frozen=True)
class AlertRules:
    """Alert rules in priority order: the first that holds names the alert."""

    offline_status: str = "OFFLINE"
    offline_alert: str = "SENSOR_OFFLINE"
    maintenance_status: str = "MAINTENANCE"
    maintenance_alert: str = "SENSOR_MAINTENANCE"
    weather_alert: str = "WEATHER_EXTREME"
    critical_density: str = "CRITICAL"
    critical_alert: str = "TRAFFIC_CRITICAL"
    # Incident types that raise an alert named after themselves.
    incident_types: tuple[str, ...] = ("ACCIDENT", "ROADWORK", "JAM")


@dataclass(frozen=True)
class JoinSettings:
    """Bounds under which a side is small enough to broadcast.

    A side is broadcast only after a bounded count proves it holds at most this
    many rows; otherwise the join is left to Spark's shuffle-based strategies.
    """

    broadcast_max_rows: int = 200_000


@dataclass(frozen=True)
class Rules:
    validation: ValidationRules = field(default_factory=ValidationRules)
    features: FeatureRules = field(default_factory=FeatureRules)
    alerts: AlertRules = field(default_factory=AlertRules)
    joins: JoinSettings = field(default_factory=JoinSettings)


DEFAULT_RULES = Rules()
