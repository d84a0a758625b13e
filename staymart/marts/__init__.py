"""The fourteen data marts, each derived from eligible, labelled events. Their grains are declared in `catalog`."""
