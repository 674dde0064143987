"""Replays of exported tables through the streaming jobs, with mid-stream restarts."""
