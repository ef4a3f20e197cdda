"""Data sources: landing folders, decoders, repairs, replays and synthetic feeds."""
