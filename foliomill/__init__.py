"""OCR quality audits and text analytics for digitised newspapers and books, on Spark."""
