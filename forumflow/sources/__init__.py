"""Reading captured responses and resolving fetch attempts."""
