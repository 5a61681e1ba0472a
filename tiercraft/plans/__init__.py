"""Jobs that read landings and stored snapshots and write the layers."""
