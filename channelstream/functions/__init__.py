"""Column functions: timetokens, channel lists, payload cipher and inspection, options."""
