select code, latitude, longitude from latest_registry
