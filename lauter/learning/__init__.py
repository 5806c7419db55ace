"""Models for imputing missing types and states, clustering geographic hubs and detecting duplicate listings."""
