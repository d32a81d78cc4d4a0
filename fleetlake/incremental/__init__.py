"""Jobs that update a stored table incrementally instead of rebuilding it."""
