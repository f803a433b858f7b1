"""Column expressions used across the library."""

from wattline.functions.columns import (
    at_time, day_start, device_uuid, energy_is_bad, energy_is_missing, energy_is_number,
    energy_text, energy_value, epoch_micros, exact_mean, floor_half_hour, floor_hour, hours,
    is_on_half_hour, minutes, parse_timestamp_text, readable_size, seconds_between,
)
