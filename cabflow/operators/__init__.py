"""DataFrame -> DataFrame operators of the trip workload, usable with `df.transform`."""
