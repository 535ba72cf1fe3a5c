"""Jobs that build the warehouse layer by layer and keep it up to date."""
