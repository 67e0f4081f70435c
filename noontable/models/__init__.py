"""Models fitted to the stored menu and poll history."""
