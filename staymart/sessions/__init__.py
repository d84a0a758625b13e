"""Sessionization of user events by inactivity gap, since the log has no session id."""
