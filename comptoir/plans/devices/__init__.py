"""Sensor and camera monitoring reports, and footfall reports."""

from comptoir.plans.devices.footfall import footfall_conversion, footfall_weekly_profile
from comptoir.plans.devices.monitoring import (
    camera_coverage,
    device_silences,
    sensor_home_stores,
)

__all__ = [
    "camera_coverage",
    "device_silences",
    "footfall_conversion",
    "footfall_weekly_profile",
    "sensor_home_stores",
]
