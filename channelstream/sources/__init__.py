"""Message sources: stored logs (file source) and the channel connector."""
