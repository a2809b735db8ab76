"""Jobs that build the clean table and report the effect of each cleaning step."""
