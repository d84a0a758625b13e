"""Destination models based on latent features, and booking models trained on the event log."""
