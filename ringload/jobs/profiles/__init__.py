"""Jobs for user profiles: an initial full export, followed by partial updates."""
