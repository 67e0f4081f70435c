"""Reports over the stored menu and poll history."""
