"""Jobs that load the shop's tables into the data lake and keep them up to date."""
