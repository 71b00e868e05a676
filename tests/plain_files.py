"""Pure-Python reference readers for archives and report files, used to verify the Spark jobs."""

import hashlib
import io
import zipfile
from dataclasses import dataclass

from lagoa.model import HEADER_NAMES, REPORT_COLUMNS


def is_report(path):
    name = path.split("/")[-1]
    lower_name = name.lower()
    is_excluded = "_colunas" in lower_name or "total" in lower_name
    return (
        name.startswith("Acessos_Banda_Larga_Fixa_")
        and lower_name.endswith(".csv")
        and not is_excluded
    )


def split_fields(line):
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == ";" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return [
        (
            field[1:-1].replace('""', '"')
            if len(field) > 1 and field[0] == field[-1] == '"'
            else field
        )
        for field in fields
    ]


@dataclass
class Report:
    file_id: int
    encoding: str
    headers: list
    lines: dict

    @classmethod
    def read(cls, file_id, content):
        try:
            content.split(b"\n")[0].decode()
            encoding, text = "UTF-8", content.decode("utf-8-sig", "replace")
        except UnicodeDecodeError:
            encoding, text = "Latin-1", content.decode("latin-1")
        header_line, *data_lines = text.replace("\r\n", "\n").split("\n")
        lines = {
            line_number: line
            for line_number, line in enumerate(data_lines, 2)
            if line.strip()
        }
        return cls(
            file_id,
            encoding,
            split_fields(header_line) if header_line.strip() else [],
            lines,
        )

    @property
    def names(self):
        char_map = str.maketrans(" -çãáéêíóôú", "__caaeeioou")
        return [
            HEADER_NAMES.get(h, h.strip().lower().translate(char_map))
            for h in self.headers
        ]

    @property
    def status(self):
        if not self.headers:
            return "no_header"
        return "ok" if len(set(self.names)) == len(self.names) else "clash"

    def rows(self):
        names = self.names
        return [
            {name: field or None for name, field in zip(names, split_fields(line))}
            for line in (self.lines.values() if self.status == "ok" else ())
        ]

    def malformed(self):
        column_count = len(self.headers)
        return [
            (
                self.file_id,
                line_number,
                "short" if field_count < column_count else "long",
                field_count,
                line,
            )
            for line_number, line in (self.lines.items() if self.status == "ok" else ())
            if (field_count := len(split_fields(line))) != column_count
        ]

    def named_headers(self):
        return [
            (self.file_id, position, header, name, self.names.count(name) > 1)
            for position, (header, name) in enumerate(zip(self.headers, self.names), 1)
        ]

    def audit(self):
        if not self.headers:
            return (self.file_id, self.status, None, None, None, None, None)
        known_columns = [
            name for name in dict.fromkeys(self.names) if name in REPORT_COLUMNS
        ]
        return (
            self.file_id,
            self.status,
            self.encoding,
            sorted(set(REPORT_COLUMNS) - set(self.names)),
            sorted(set(self.names) - set(REPORT_COLUMNS)),
            known_columns != sorted(known_columns, key=REPORT_COLUMNS.index),
            len(self.lines),
        )


def read_reports(files):
    return [
        Report.read(f["file_id"], f["content"])
        for f in files
        if is_report(f["file_path"])
    ]


def expected_bronze_rows(reports, columns=REPORT_COLUMNS):
    return [tuple(map(row.get, columns)) for report in reports for row in report.rows()]


def expected_landed_members(archives):
    """Map each report name to (archive_id, content) from the latest valid archive containing it."""
    latest_by_name = {}
    for archive in sorted(
        archives, key=lambda row: (row["fetched_at"], row["archive_id"])
    ):
        try:
            with zipfile.ZipFile(io.BytesIO(archive["content"])) as zip_file:
                members = [
                    (entry.filename, zip_file.read(entry))
                    for entry in zip_file.infolist()
                ]
        except zipfile.BadZipFile:
            continue
        for path, content in members:
            if is_report(path):
                latest_by_name[path.split("/")[-1]] = (archive["archive_id"], content)
    return latest_by_name


def expected_landed_listing(archives):
    return [
        (name, archive_id, len(content), hashlib.sha256(content).hexdigest())
        for name, (archive_id, content) in expected_landed_members(archives).items()
    ]
