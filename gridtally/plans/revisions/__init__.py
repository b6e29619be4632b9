"""Apply published revisions to stored readings and statistics."""
