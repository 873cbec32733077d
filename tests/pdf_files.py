"""Helpers for building small PDF files in tests."""


def make_pdf(
    *contents, filters=b"", font=b"/Encoding /WinAnsiEncoding", extra_stream=b""
):
    """Build a PDF with one page per content stream, storing the page objects in reverse order."""
    page_refs = b" ".join(
        b"%d 0 R" % (4 + 2 * index) for index in reversed(range(len(contents)))
    )
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Count %d /Kids [%s] >>" % (len(contents), page_refs),
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Helvetica %s >>" % font,
    ]
    for content in reversed(contents):
        page = b"<< /Type /Page /Parent 2 0 R /Resources << /Font << /F1 3 0 R >> >> /Contents %d 0 R >>"
        objects += [
            page % (len(objects) + 2),
            b"<< /Length %d %s >>\nstream\n%s\nendstream"
            % (len(content), filters, content),
        ]
    objects.append(
        b"<< /Length %d >>\nstream\n%s\nendstream" % (len(extra_stream), extra_stream)
    )
    body = b"%PDF-1.4\n"
    xref_entries = b"0000000000 65535 f \n"
    for object_id, content in enumerate(objects, 1):
        body, xref_entries = body + b"%d 0 obj\n%s\nendobj\n" % (
            object_id,
            content,
        ), xref_entries + b"%010d 00000 n \n" % len(body)
    size = len(objects) + 1
    return (
        body
        + b"xref\n0 %d\n%strailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (size, xref_entries, size, len(body))
    )


def make_content_stream(*lines):
    escaped = (
        line.encode("cp1252").replace(b"(", rb"\(").replace(b")", rb"\)")
        for line in lines
    )
    return b"\n".join(
        b"BT /F1 10 Tf 1 0 0 1 50 %d Tm (%s) Tj ET" % (800 - 20 * row, line)
        for row, line in enumerate(escaped)
    )
