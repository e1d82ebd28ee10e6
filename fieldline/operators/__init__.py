"""DataFrame -> DataFrame operators over the sensor tables."""
